{statuses}
SELECT status_id, CAST(pos AS INTEGER) AS pos, created_at, tag FROM occ
