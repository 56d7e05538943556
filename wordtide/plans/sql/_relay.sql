-- shared prelude (not a query): routed and parsed relay records, 3-second batches and the gate
WITH routed AS (
    SELECT r.record_id, r.received_at, r.value, b.source, b.layout
    FROM relay_records r JOIN boards b ON contains(r.value, b.source || ':::')
),
ent AS (SELECT *, substr(value, length(source) + 4) AS body, string_split(value, ':::') AS parts FROM routed),
ent2 AS (SELECT *, string_split(body, '>') AS gt FROM ent),
ent3 AS (
    SELECT *,
           CASE WHEN len(list_filter(gt[2:], lambda x: x <> '')) > 0 THEN gt[2] END AS f1,
           CASE WHEN len(list_filter(gt[3:], lambda x: x <> '')) > 0 THEN gt[3] END AS f2,
           CASE WHEN len(list_filter(parts[2:], lambda x: x <> '')) > 0 THEN parts[2] END AS p1,
           CASE WHEN len(list_filter(parts[3:], lambda x: x <> '')) > 0 THEN parts[3] END AS p2
    FROM ent2
),
ent4 AS (SELECT *, string_split(f1, ';') AS sc FROM ent3),
ent5 AS (SELECT *, substr(CASE WHEN len(list_filter(sc[2:], lambda x: x <> '')) > 0 THEN sc[2] END, 4) AS g FROM ent4),
rent AS (
    SELECT record_id, received_at, value, source, layout,
           CASE WHEN layout = 'inline' THEN left(g, greatest(length(g) - 1, 0)) ELSE p1 END AS id_text,
           CASE WHEN layout = 'inline' THEN left(f2, greatest(length(f2) - 3, 0))
                ELSE replace(replace(p2, '<strong>', ''), '</strong>', '') END AS title,
           epoch_us(received_at) // 3000000 AS b
    FROM ent5
),
rposts_all AS (
    SELECT record_id, received_at, source, TRY_CAST(id_text AS BIGINT) AS post_id, title, b
    FROM rent
    WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) > 0 AND title IS NOT NULL
),
rposts AS (
    SELECT p.*, {relay_start} AS start_mark
    FROM rposts_all p LEFT JOIN keyword_marks km ON km.source = p.source
    WHERE {relay_filter}
),
rwr AS (
    SELECT *, CASE WHEN title = '' THEN [''] WHEN rtrim(title, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(title, ' '), ' ') END AS words
    FROM rposts
),
rbm AS (SELECT source, b, max(CASE WHEN len(words) > 0 THEN post_id END) AS bmax, max(start_mark) AS start_mark
        FROM rwr GROUP BY ALL),
rmk AS (
    SELECT source, b, bmax,
           greatest(start_mark, coalesce(max(bmax) OVER (PARTITION BY source ORDER BY b
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS mark_before
    FROM rbm
),
noise AS (SELECT list(term ORDER BY seq) AS terms FROM noise_terms),
rtokens AS (
    SELECT rwr.record_id, rwr.source, rwr.b, rwr.post_id, unnest(rwr.words) AS token
    FROM rwr JOIN rmk USING (source, b)
    WHERE rwr.post_id > rmk.mark_before AND len(rwr.words) > 0
),
rclean AS (
    SELECT *, list_reduce(list_prepend(token, (SELECT terms FROM noise)), lambda a, x: replace(a, x, '')) AS word
    FROM rtokens
),
rkept AS (
    SELECT * FROM rclean
    WHERE word NOT IN ('', ',', '.') AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
),
rkw AS (SELECT source, min(b) AS b, post_id, word FROM rkept GROUP BY source, post_id, word)
