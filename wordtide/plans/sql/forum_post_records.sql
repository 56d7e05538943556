{forum}
SELECT snapshot_id, source, batch_id, CAST(line_no AS INTEGER) AS line_no, post_id, title FROM rec
