{forum},
seq AS (
    SELECT *, lag(title) OVER (PARTITION BY source, post_id ORDER BY fetched_at, snapshot_id, line_no) AS old_title
    FROM rec
)
SELECT source, post_id, fetched_at AS changed_at, old_title, title AS new_title
FROM seq WHERE old_title IS NOT NULL AND old_title <> title
