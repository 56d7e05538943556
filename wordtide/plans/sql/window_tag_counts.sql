{statuses},
panes AS (SELECT epoch_us(created_at) // 2000000 AS p, tag, count(*) AS n FROM occ GROUP BY ALL),
win AS (
    SELECT 60 AS ws, p - k AS w, tag, sum(n) AS n FROM panes, range(0, 30) r(k) GROUP BY ALL
    UNION ALL
    SELECT 10 AS ws, p - k AS w, tag, sum(n) AS n FROM panes, range(0, 5) r(k) GROUP BY ALL
)
SELECT CAST(ws AS INTEGER) AS window_seconds, to_timestamp(w * 2) AS window_start, to_timestamp(w * 2 + ws) AS window_end,
       tag, CAST(n AS BIGINT) AS n
FROM win
