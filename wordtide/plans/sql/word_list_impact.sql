{forum},
terms AS (SELECT (SELECT terms FROM noise) AS all_terms, seq, term, row_number() OVER (ORDER BY seq) AS k FROM noise_terms),
hits AS (
    SELECT 'noise' AS list, t.term AS entry, c.source, c.post_id
    FROM tokens c, terms t
    WHERE t.term <> '' AND contains(list_reduce(list_prepend(c.token, t.all_terms[1:t.k - 1]), lambda a, x: replace(a, x, '')), t.term)
    UNION
    SELECT 'stop', word, source, post_id FROM cleaned
),
entries AS (SELECT 'noise' AS list, term AS entry FROM noise_terms UNION SELECT 'stop', word FROM stop_words)
SELECT e.list, e.entry, count(h.post_id) AS n_posts
FROM entries e LEFT JOIN hits h USING (list, entry)
GROUP BY e.list, e.entry
