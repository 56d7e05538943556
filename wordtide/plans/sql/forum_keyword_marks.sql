{forum},
batches AS (SELECT source, max(batch_id) AS last_batch_id FROM pg GROUP BY source),
maxes AS (SELECT source, max(post_id) AS mark FROM wr WHERE len(words) > 0 GROUP BY source)
SELECT b.source, CAST(coalesce(maxes.mark, 0) AS BIGINT) AS mark, batches.last_batch_id
FROM boards b LEFT JOIN batches USING (source) LEFT JOIN maxes USING (source)
WHERE b.channel = 'pages'
