{statuses},
panes AS (SELECT epoch_us(created_at) // 2000000 AS p, tag, count(*) AS n FROM occ GROUP BY ALL),
win AS (SELECT p - k AS w, tag, sum(n) AS n FROM panes, range(0, {length} // 2) r(k) GROUP BY ALL),
ranked AS (SELECT w, tag, n, row_number() OVER (PARTITION BY w ORDER BY n DESC, tag ASC) AS rk FROM win)
SELECT to_timestamp(w * 2) AS window_start, to_timestamp(w * 2 + {length}) AS window_end,
       CAST(rk AS INTEGER) AS rank, tag, CAST(n AS BIGINT) AS n
FROM ranked WHERE rk <= 10
