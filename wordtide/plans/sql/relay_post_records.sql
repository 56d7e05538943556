{relay}
SELECT record_id, received_at, source, post_id, title FROM rposts
