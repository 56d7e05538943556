{forum}
SELECT source || '|' || CAST(post_id AS VARCHAR) || '|' || word AS doc_id, source, post_id, word,
       '{{"@timestamp":' || to_json(strftime(batch_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || '+0000')
       || ',"word":' || to_json(word) || ',"number":' || to_json(CAST(post_id AS VARCHAR)) || '}}' AS body
FROM kwt
