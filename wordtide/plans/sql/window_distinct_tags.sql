{statuses},
x AS (SELECT epoch_us(created_at) // 2000000 AS p, status_id, tag FROM occ),
win AS (
    SELECT 60 AS ws, p - k AS w, status_id, tag FROM x, range(0, 30) r(k)
    UNION ALL
    SELECT 10 AS ws, p - k AS w, status_id, tag FROM x, range(0, 5) r(k)
)
SELECT CAST(ws AS INTEGER) AS window_seconds, to_timestamp(w * 2) AS window_start,
       count(DISTINCT tag) AS n_tags, count(*) AS n_occurrences, count(DISTINCT status_id) AS n_statuses
FROM win GROUP BY ws, w
