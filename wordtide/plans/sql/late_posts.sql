{forum},
firsts AS (SELECT source, post_id, min(batch_id) AS first_batch_id FROM wr WHERE len(words) > 0 GROUP BY ALL)
SELECT f.source, f.post_id, f.first_batch_id, mk.mark_before AS mark, mk.mark_before - f.post_id AS gap
FROM firsts f JOIN mk ON mk.source = f.source AND mk.batch_id = f.first_batch_id
WHERE f.post_id <= mk.mark_before
