SELECT status_id, received_at,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN text IS NULL OR NOT regexp_matches(text, '[^\s]') THEN 'no_text'
            ELSE 'ok' END AS verdict,
       CAST(trunc((epoch_us(received_at) - epoch_us(created_at)) / 1000) AS BIGINT) AS received_delay_ms
FROM (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS rn FROM statuses)
