{relay}
SELECT record_id, NULL::VARCHAR AS source, 'empty' AS reason, value FROM relay_records WHERE value = ''
UNION ALL
SELECT record_id, NULL::VARCHAR, 'unrouted', value FROM relay_records
WHERE value <> '' AND record_id NOT IN (SELECT record_id FROM routed)
UNION ALL
SELECT record_id, source,
       CASE WHEN NOT coalesce(regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) > 0, false) THEN 'bad_id'
            ELSE 'no_title' END,
       value
FROM rent
WHERE NOT coalesce(regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) > 0, false) OR title IS NULL
