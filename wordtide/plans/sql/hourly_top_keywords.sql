{forum},
per AS (SELECT source, epoch_us(batch_at) // 3600000000 AS h, word, count(*) AS n_posts FROM kwt GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, h ORDER BY n_posts DESC, word ASC) AS rk FROM per)
SELECT source, to_timestamp(h * 3600) AS hour, CAST(rk AS INTEGER) AS rank, word, n_posts FROM ranked WHERE rk <= 10
