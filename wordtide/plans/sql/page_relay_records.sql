{forum}
SELECT snapshot_id, source, CAST(line_no AS INTEGER) AS line_no, source || ':::' || line AS value
FROM ent_inline
UNION ALL
SELECT snapshot_id, source, CAST(line_no AS INTEGER) AS line_no,
       source || ':::' || CAST(TRY_CAST(id_text AS BIGINT) AS VARCHAR) || '::: ' || line AS value
FROM ent_paired
WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) > 0
