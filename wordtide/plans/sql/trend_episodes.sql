{statuses},
panes AS (SELECT epoch_us(created_at) // 2000000 AS p, tag, count(*) AS n FROM occ GROUP BY ALL),
win AS (SELECT p - k AS w, tag, sum(n) AS n FROM panes, range(0, 30) r(k) GROUP BY ALL),
ranked AS (SELECT w, tag, n, row_number() OVER (PARTITION BY w ORDER BY n DESC, tag ASC) AS rk FROM win QUALIFY rk <= 10),
begun AS (SELECT *, coalesce(w - lag(w) OVER (PARTITION BY tag ORDER BY w) > 1, TRUE) AS new FROM ranked),
episode AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY tag ORDER BY w) AS e FROM begun)
SELECT tag, to_timestamp(min(w) * 2) AS entered_at, to_timestamp(max(w) * 2 + 60) AS left_at, count(*) AS n_windows,
       CAST(min(rk) AS INTEGER) AS best_rank, CAST(max(n) AS BIGINT) AS peak_n, to_timestamp(arg_min(w, (-n, w)) * 2) AS peak_at
FROM episode GROUP BY tag, e
