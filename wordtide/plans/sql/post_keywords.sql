{forum},
firsts AS (SELECT source, post_id, word, min(pos) AS pos, min(batch_id) AS batch_id FROM kept GROUP BY ALL),
titles AS (SELECT source, post_id, arg_min(title, (snapshot_id, line_no)) AS title FROM tokens GROUP BY ALL)
SELECT f.source, f.post_id, min(f.batch_id) AS batch_id, any_value(t.title) AS title,
       list(f.word ORDER BY f.pos, f.word) AS words
FROM firsts f JOIN titles t USING (source, post_id)
GROUP BY f.source, f.post_id
