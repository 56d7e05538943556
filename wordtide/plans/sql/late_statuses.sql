{statuses}
SELECT status_id, created_at, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_s,
       CAST(coalesce(len(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))), 0) AS INTEGER) AS n_tags
FROM s
WHERE epoch_us(received_at) - epoch_us(created_at) > 600000000
