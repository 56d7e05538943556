{statuses},
per AS (SELECT tag, epoch_us(received_at) // 10000000 AS b, count(*) AS batch_count FROM occ GROUP BY ALL)
SELECT tag, to_timestamp(b * 10) AS batch_start, batch_count,
       CAST(sum(batch_count) OVER (PARTITION BY tag ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM per
