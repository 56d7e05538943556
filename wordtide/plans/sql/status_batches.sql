WITH rows_per AS (SELECT epoch_us(received_at) // 2000000 AS b, count(*) AS n_rows FROM statuses GROUP BY ALL),
firsts AS (
    SELECT status_id, min(received_at) AS first_at,
           max(coalesce(len(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))), 0)) AS n_tags
    FROM statuses GROUP BY status_id
),
new_per AS (SELECT epoch_us(first_at) // 2000000 AS b, count(*) AS n_new, sum(n_tags) AS n_tags FROM firsts GROUP BY ALL)
SELECT to_timestamp(b * 2) AS batch_start, n_rows, coalesce(n_new, 0) AS n_new, CAST(coalesce(n_tags, 0) AS BIGINT) AS n_tags
FROM rows_per LEFT JOIN new_per USING (b)
