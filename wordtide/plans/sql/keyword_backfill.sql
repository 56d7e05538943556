{forum},
first_shown AS (SELECT source, post_id, min(batch_id) AS batch_id FROM wr WHERE len(words) > 0 GROUP BY source, post_id),
missed AS (SELECT f.* FROM first_shown f JOIN mk USING (source, batch_id) WHERE f.post_id <= mk.mark_before),
mtok AS (SELECT wr.source, wr.batch_id, wr.post_id, unnest(wr.words) AS token FROM wr JOIN missed USING (source, post_id, batch_id)),
mclean AS (
    SELECT source, batch_id, post_id, list_reduce(list_prepend(token, (SELECT terms FROM noise)), lambda a, x: replace(a, x, '')) AS word
    FROM mtok
)
SELECT DISTINCT source, batch_id, post_id, word
FROM mclean
WHERE word NOT IN ('', ',', '.') AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
