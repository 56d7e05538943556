{forum},
batches AS (SELECT DISTINCT source, batch_id FROM pg),
hist AS (
    SELECT b.source, b.batch_id, bm.bmax,
           coalesce(max(bm.bmax) OVER (PARTITION BY b.source ORDER BY b.batch_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark_before
    FROM batches b LEFT JOIN bm USING (source, batch_id)
),
passed AS (
    SELECT wr.source, wr.batch_id, count(DISTINCT wr.post_id) AS n_passed
    FROM wr JOIN hist USING (source, batch_id)
    WHERE len(wr.words) > 0 AND wr.post_id > hist.mark_before GROUP BY ALL
)
SELECT source, batch_id, CAST(mark_before AS BIGINT) AS mark_before, bmax AS batch_max,
       CAST(greatest(mark_before, coalesce(bmax, 0)) AS BIGINT) AS mark_after, coalesce(n_passed, 0) AS n_passed
FROM hist LEFT JOIN passed USING (source, batch_id)
