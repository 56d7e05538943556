{statuses},
per AS (SELECT epoch_us(created_at) // 3600000000 AS h, author_id, count(*) AS n FROM occ GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n DESC, author_id ASC) AS rk,
                  sum(n) OVER (PARTITION BY h) AS total FROM per)
SELECT to_timestamp(h * 3600) AS hour, CAST(rk AS INTEGER) AS rank, author_id, n, n / total AS share
FROM ranked WHERE rk <= 5
