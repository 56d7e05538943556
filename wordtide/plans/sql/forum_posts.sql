{forum}
SELECT source, post_id, arg_min(title, (fetched_at, snapshot_id, line_no)) AS title,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at, count(DISTINCT snapshot_id) AS n_snapshots
FROM rec GROUP BY source, post_id
