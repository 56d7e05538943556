{forum},
health AS (
    SELECT source, epoch_us(fetched_at) // 3600000000 AS h, count(*) AS n_fetches,
           count(*) FILTER (WHERE status IS NULL OR html IS NULL) AS n_failed,
           count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_ok,
           count(*) FILTER (WHERE status >= 400) AS n_error,
           count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL AND NOT contains(html, '</html>')) AS n_truncated
    FROM page_snapshots GROUP BY ALL
),
posts AS (SELECT source, epoch_us(fetched_at) // 3600000000 AS h, count(*) AS n_posts FROM rec GROUP BY ALL)
SELECT source, to_timestamp(h * 3600) AS hour, n_fetches, n_failed, n_ok, n_error, n_truncated,
       coalesce(n_posts, 0) AS n_posts
FROM health LEFT JOIN posts USING (source, h)
