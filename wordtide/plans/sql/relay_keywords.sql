{relay}
SELECT source, to_timestamp(b * 3) AS batch_start, post_id, word FROM rkw
