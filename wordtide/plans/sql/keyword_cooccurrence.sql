{forum}
SELECT a.source, CAST(a.batch_at AT TIME ZONE 'UTC' AS DATE) AS day, a.word AS word_a, b.word AS word_b, count(DISTINCT a.post_id) AS n_posts
FROM kwt a JOIN kwt b ON a.source = b.source AND a.post_id = b.post_id AND a.word < b.word
GROUP BY ALL
