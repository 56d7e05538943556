{forum}
SELECT source, word, min(batch_at) AS first_seen_at, arg_min(post_id, (batch_at, post_id)) AS first_post_id,
       count(*) AS n_posts
FROM kwt GROUP BY source, word
