SELECT snapshot_id, source, batch_id, CAST(generate_subscripts(string_split(html, chr(10)), 1) - 1 AS INTEGER) AS line_no,
       unnest(string_split(html, chr(10))) AS line
FROM page_snapshots WHERE status >= 200 AND html IS NOT NULL
