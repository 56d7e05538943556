-- shared prelude (not a query): post records of usable listing pages, words, and the uncapped gate
WITH pg AS (
    SELECT s.snapshot_id, s.source, s.batch_id, s.fetched_at, b.layout, b.anchor_marker,
           string_split(s.html, chr(10)) AS lines
    FROM page_snapshots s JOIN boards b USING (source)
    WHERE s.status >= 200 AND s.html IS NOT NULL
),
ln AS (
    SELECT snapshot_id, source, batch_id, fetched_at, layout, anchor_marker,
           unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM pg
),
inl AS (
    SELECT *, string_split(line, '>') AS gt FROM ln
    WHERE layout = 'inline' AND contains(line, 'td class="sbj"') AND NOT contains(line, '[공지]')
),
inl2 AS (
    SELECT *,
           CASE WHEN len(list_filter(gt[2:], lambda x: x <> '')) > 0 THEN gt[2] END AS f1,
           CASE WHEN len(list_filter(gt[3:], lambda x: x <> '')) > 0 THEN gt[3] END AS f2
    FROM inl
),
inl3 AS (SELECT *, string_split(f1, ';') AS sc FROM inl2),
inl4 AS (SELECT *, substr(CASE WHEN len(list_filter(sc[2:], lambda x: x <> '')) > 0 THEN sc[2] END, 4) AS g FROM inl3),
ent_inline AS (
    SELECT snapshot_id, source, batch_id, fetched_at, layout, line_no AS id_line_no, line_no, line,
           left(g, greatest(length(g) - 1, 0)) AS id_text,
           left(f2, greatest(length(f2) - 3, 0)) AS title
    FROM inl4
),
par AS (
    SELECT *, contains(line, anchor_marker) AS is_a,
           NOT contains(line, anchor_marker) AND contains(line, '<strong>') AND NOT contains(line, 'a href') AS is_t
    FROM ln WHERE layout = 'paired'
),
par2 AS (
    SELECT *, max(CASE WHEN is_a THEN line_no END) OVER w AS last_a, max(CASE WHEN is_t THEN line_no END) OVER w AS last_t
    FROM par
    WINDOW w AS (PARTITION BY snapshot_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
anchors AS (
    SELECT snapshot_id, line_no, line, string_split(line, '&') AS amp,
           string_split(anchor_marker, '&')[-1] || '=' AS akey
    FROM par WHERE is_a
),
anchor_ids AS (
    SELECT snapshot_id, line_no,
           replace(CASE WHEN len(list_filter(amp[2:], lambda x: x <> '')) > 0 THEN amp[2] END, akey, '') AS id_text
    FROM anchors
),
par_titles AS (SELECT * FROM par2 WHERE is_t AND last_a IS NOT NULL AND (last_t IS NULL OR last_a > last_t)),
ent_paired AS (
    SELECT t.snapshot_id, t.source, t.batch_id, t.fetched_at, t.layout, a.line_no AS id_line_no, t.line_no, t.line,
           a.id_text,
           replace(replace(split_part(' ' || t.line, ':::', 1), '<strong>', ''), '</strong>', '') AS title
    FROM par_titles t JOIN anchor_ids a ON a.snapshot_id = t.snapshot_id AND a.line_no = t.last_a
),
ent AS (SELECT * FROM ent_inline UNION ALL SELECT * FROM ent_paired),
rec AS (
    SELECT snapshot_id, source, batch_id, fetched_at, line_no, TRY_CAST(id_text AS BIGINT) AS post_id, title
    FROM ent
    WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) > 0 AND title IS NOT NULL
),
wr AS (
    SELECT *, CASE WHEN title = '' THEN [''] WHEN rtrim(title, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(title, ' '), ' ') END AS words
    FROM rec
),
bm AS (SELECT source, batch_id, max(CASE WHEN len(words) > 0 THEN post_id END) AS bmax FROM wr GROUP BY ALL),
mk AS (
    SELECT source, batch_id, bmax,
           coalesce(max(bmax) OVER (PARTITION BY source ORDER BY batch_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark_before
    FROM bm
),
noise AS (SELECT list(term ORDER BY seq) AS terms FROM noise_terms),
tokens AS (
    SELECT wr.snapshot_id, wr.source, wr.batch_id, wr.fetched_at, wr.line_no, wr.post_id, wr.title,
           unnest(wr.words) AS token, generate_subscripts(wr.words, 1) - 1 AS pos
    FROM wr JOIN mk USING (source, batch_id)
    WHERE wr.post_id > mk.mark_before AND len(wr.words) > 0
),
cleaned AS (
    SELECT *, list_reduce(list_prepend(token, (SELECT terms FROM noise)), lambda a, x: replace(a, x, '')) AS word
    FROM tokens
),
kept AS (
    SELECT * FROM cleaned
    WHERE word NOT IN ('', ',', '.') AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
),
kw AS (SELECT source, min(batch_id) AS batch_id, post_id, word FROM kept GROUP BY source, post_id, word),
bt AS (SELECT source, batch_id, min(fetched_at) AS batch_at FROM page_snapshots GROUP BY ALL),
kwt AS (SELECT kw.*, bt.batch_at FROM kw JOIN bt USING (source, batch_id))
