{forum},
good AS (
    SELECT s.snapshot_id, s.source, s.fetched_at FROM page_snapshots s JOIN boards b USING (source)
    WHERE s.status BETWEEN 200 AND 299 AND contains(s.html, '</html>')
),
bad AS (
    SELECT snapshot_id FROM ent_inline WHERE NOT coalesce(regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) > 0, FALSE)
    UNION
    SELECT snapshot_id FROM anchor_ids WHERE NOT coalesce(regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) > 0, FALSE)
),
listing AS (SELECT source, fetched_at, bool_or(snapshot_id IN (SELECT snapshot_id FROM bad)) AS spoilt FROM good GROUP BY ALL),
shown AS (SELECT DISTINCT g.source, g.fetched_at, r.post_id FROM rec r JOIN good g USING (snapshot_id)),
last_shown AS (SELECT source, post_id, max(fetched_at) AS last_seen_at FROM shown GROUP BY ALL),
missing AS (
    SELECT l.source, l.post_id, l.last_seen_at, min(c.fetched_at) AS missing_at
    FROM last_shown l JOIN listing c ON c.source = l.source AND c.fetched_at > l.last_seen_at AND NOT c.spoilt
    GROUP BY ALL
),
gone AS (
    SELECT * FROM missing m WHERE EXISTS (
        SELECT 1 FROM shown a JOIN shown b USING (source, post_id)
        WHERE a.source = m.source AND a.fetched_at = m.last_seen_at AND b.fetched_at = m.missing_at AND a.post_id < m.post_id)
)
SELECT kw.source || '|' || kw.post_id || '|' || kw.word AS doc_id, kw.source, kw.post_id, kw.word, gone.last_seen_at, gone.missing_at
FROM kw JOIN gone USING (source, post_id)
