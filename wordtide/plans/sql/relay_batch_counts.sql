{relay},
routed_n AS (SELECT source, b, count(*) AS n_records FROM rent GROUP BY ALL),
posts_n AS (SELECT source, b, count(*) AS n_posts FROM rposts GROUP BY ALL),
passed AS (
    SELECT rwr.source, rwr.b, count(DISTINCT rwr.post_id) AS n_passed
    FROM rwr JOIN rmk USING (source, b)
    WHERE len(rwr.words) > 0 AND rwr.post_id > rmk.mark_before GROUP BY ALL
),
kw_n AS (SELECT source, b, count(*) AS n_keywords FROM rkw GROUP BY ALL),
after AS (SELECT source, b, greatest(mark_before, coalesce(bmax, 0)) AS mark_after FROM rmk)
SELECT to_timestamp(r.b * 3) AS batch_start, r.source, r.n_records, coalesce(p.n_posts, 0) AS n_posts,
       coalesce(pa.n_passed, 0) AS n_passed, coalesce(k.n_keywords, 0) AS n_keywords,
       CAST(coalesce(max(a.mark_after) OVER (PARTITION BY r.source ORDER BY r.b
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS mark_after
FROM routed_n r LEFT JOIN posts_n p USING (source, b) LEFT JOIN passed pa USING (source, b)
LEFT JOIN kw_n k USING (source, b) LEFT JOIN after a USING (source, b)
