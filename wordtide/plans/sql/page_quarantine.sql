{forum},
bad_inline AS (
    SELECT snapshot_id, source, CAST(id_line_no AS INTEGER) AS line_no, coalesce(id_text, '') AS detail FROM ent_inline
),
bad_paired AS (
    SELECT a.snapshot_id, p.source, CAST(a.line_no AS INTEGER) AS line_no, coalesce(a.id_text, '') AS detail
    FROM anchor_ids a JOIN (SELECT DISTINCT snapshot_id, source FROM par) p USING (snapshot_id)
)
SELECT snapshot_id, source, NULL::INTEGER AS line_no, 'no_response' AS reason, NULL::VARCHAR AS detail
FROM page_snapshots WHERE status IS NULL OR html IS NULL
UNION ALL
SELECT snapshot_id, source, NULL::INTEGER, 'bad_status', NULL::VARCHAR FROM page_snapshots WHERE status < 200
UNION ALL
SELECT snapshot_id, source, NULL::INTEGER, 'unknown_board', NULL::VARCHAR
FROM page_snapshots WHERE source NOT IN (SELECT source FROM boards)
UNION ALL
SELECT snapshot_id, source, line_no, 'bad_id', detail FROM (SELECT * FROM bad_inline UNION ALL SELECT * FROM bad_paired)
WHERE NOT (regexp_full_match(detail, '[0-9]+') AND coalesce(TRY_CAST(detail AS BIGINT) > 0, false))
