-- shared prelude (not a query): deduplicated statuses and their hashtag occurrences
WITH s AS (
    SELECT status_id, min(received_at) AS received_at, any_value(created_at) AS created_at,
           any_value(author_id) AS author_id, any_value(text) AS text
    FROM statuses GROUP BY status_id
),
tok AS (
    SELECT status_id, created_at, received_at, author_id,
           unnest(string_split(text, ' ')) AS tag,
           generate_subscripts(string_split(text, ' '), 1) - 1 AS pos
    FROM s WHERE text IS NOT NULL
),
occ AS (SELECT * FROM tok WHERE starts_with(tag, '#'))
