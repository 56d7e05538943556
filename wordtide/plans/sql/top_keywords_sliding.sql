{forum},
panes AS (SELECT epoch_us(batch_at) // 600000000 AS p, word, count(*) AS n FROM kwt GROUP BY ALL),
win AS (SELECT p - k AS w, word, sum(n) AS n_posts FROM panes, range(0, 6) r(k) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY n_posts DESC, word ASC) AS rk FROM win)
SELECT to_timestamp(w * 600) AS window_start, to_timestamp(w * 600 + 3600) AS window_end, CAST(rk AS INTEGER) AS rank,
       word, CAST(n_posts AS BIGINT) AS n_posts
FROM ranked WHERE rk <= 10
