{statuses},
panes AS (SELECT epoch_us(created_at) // 2000000 AS p, tag, count(*) AS n FROM occ GROUP BY ALL),
win AS (
    SELECT 60 AS ws, p - k AS w, tag, sum(n) AS n FROM panes, range(0, 30) r(k) GROUP BY ALL
    UNION ALL
    SELECT 10 AS ws, p - k AS w, tag, sum(n) AS n FROM panes, range(0, 5) r(k) GROUP BY ALL
),
ranked AS (SELECT ws, w, tag, n, row_number() OVER (PARTITION BY ws, w ORDER BY n DESC, tag ASC) AS rk FROM win),
lines AS (
    SELECT ws, w, 0 AS line_no, 'Popular topics in last ' || ws || ' seconds (' || count(*) || ' total):' AS line
    FROM win GROUP BY ws, w
    UNION ALL
    SELECT ws, w, rk AS line_no, tag || ' (' || n || ' tweets)' AS line FROM ranked WHERE rk <= 10
)
SELECT CAST(ws AS INTEGER) AS window_seconds, to_timestamp(w * 2 + ws) AS window_end, CAST(line_no AS INTEGER) AS line_no, line
FROM lines
