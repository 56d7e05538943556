{statuses},
panes AS (SELECT epoch_us(created_at) // 2000000 AS p, tag, count(*) AS n, count(DISTINCT status_id) AS ns FROM occ GROUP BY ALL),
win AS (SELECT p - k AS w, tag, sum(n) AS n, sum(ns) AS ns FROM panes, range(0, 5) r(k) GROUP BY ALL HAVING sum(n) >= 5),
hr AS (
    SELECT w.w, w.tag, any_value(w.n) AS n, any_value(w.ns) AS ns, coalesce(sum(p.n), 0) AS h
    FROM win w LEFT JOIN panes p ON p.tag = w.tag AND p.p >= w.w - 1800 AND p.p < w.w
    GROUP BY w.w, w.tag
)
SELECT to_timestamp(w * 2) AS window_start, tag, CAST(n AS BIGINT) AS n, CAST(ns AS BIGINT) AS n_statuses, h / 360.0 AS hour_avg
FROM hr
WHERE n * 360 >= 5 * h AND w * 2000000 - 3600000000 >= (SELECT min(epoch_us(created_at)) FROM statuses)
