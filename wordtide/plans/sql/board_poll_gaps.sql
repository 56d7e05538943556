{forum},
good AS (SELECT * FROM page_snapshots JOIN (SELECT source FROM boards) USING (source)
         WHERE status BETWEEN 200 AND 299 AND contains(html, '</html>')),
cycles AS (SELECT source, batch_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at FROM good GROUP BY ALL),
gaps AS (SELECT source, batch_id AS a, lead(batch_id) OVER w AS b, last_at, lead(first_at) OVER w AS next_at FROM cycles
         WINDOW w AS (PARTITION BY source ORDER BY batch_id)),
posts AS (SELECT DISTINCT source, batch_id, post_id FROM rec WHERE snapshot_id IN (SELECT snapshot_id FROM good))
SELECT source, a AS from_batch_id, b AS to_batch_id, b - a - 1 AS n_missed, last_at AS from_at, next_at AS to_at,
       (SELECT count(*) FROM posts p JOIN posts q ON p.source = q.source AND p.post_id = q.post_id
        WHERE p.source = gaps.source AND p.batch_id = a AND q.batch_id = b) AS n_shared
FROM gaps WHERE b - a > 1
