WITH lexicon AS (
    SELECT lower(string_split(line, ',')[1]) AS term,
           arg_max(lower(string_split(line, ',')[2]), line_no) AS feel,
           CAST(max(line_no) AS INTEGER) AS line_no
    FROM lexicon_lines WHERE line <> '' GROUP BY 1
),
distinct_posts AS (
    SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT author_id, created_at, post_id, text FROM posts)
),
pieces AS (SELECT *, unnest(string_split(text, ' ')) AS token FROM distinct_posts WHERE text IS NOT NULL),
terms AS (
    SELECT *, lower(CASE WHEN starts_with(token, '#') THEN substr(token, 2) ELSE token END) AS term
    FROM pieces
),
counts AS (
    SELECT n, author_id, created_at, post_id, text, feel, count(*) AS m
    FROM terms JOIN lexicon USING (term) WHERE term <> '' GROUP BY ALL
),
labelled AS (
    SELECT author_id, created_at, post_id, text, arg_min(feel, (-m, feel)) AS feel
    FROM counts GROUP BY n, author_id, created_at, post_id, text
),
pairs AS (
    SELECT feel AS from_feel,
           lead(feel) OVER (PARTITION BY author_id ORDER BY created_at, post_id, text) AS to_feel
    FROM labelled
)
SELECT from_feel, to_feel, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_feel) AS share
FROM pairs WHERE to_feel IS NOT NULL GROUP BY from_feel, to_feel
