WITH pairs AS (
    SELECT r.record_id, r.value, max(e.record_id) AS original_record_id
    FROM relay_records r JOIN relay_records e
      ON e.value = r.value AND e.record_id < r.record_id
     AND epoch_us(r.received_at) - epoch_us(e.received_at) BETWEEN 0 AND 5000000
    WHERE r.value <> ''
    GROUP BY r.record_id, r.value
)
SELECT p.record_id, p.value, p.original_record_id,
       CAST(trunc((epoch_us(r.received_at) - epoch_us(e.received_at)) / 1000) AS BIGINT) AS lag_ms
FROM pairs p JOIN relay_records r ON r.record_id = p.record_id JOIN relay_records e ON e.record_id = p.original_record_id
