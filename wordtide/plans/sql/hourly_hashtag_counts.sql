{statuses}
SELECT to_timestamp((epoch_us(created_at) // 3600000000) * 3600) AS hour, replace(tag, '#', '') AS word,
       count(*) AS n, count(DISTINCT status_id) AS n_statuses, count(DISTINCT author_id) AS n_authors
FROM occ GROUP BY ALL
