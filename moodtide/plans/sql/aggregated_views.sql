WITH lexicon AS (
    SELECT lower(string_split(line, ',')[1]) AS term,
           arg_max(lower(string_split(line, ',')[2]), line_no) AS feel,
           CAST(max(line_no) AS INTEGER) AS line_no
    FROM lexicon_lines WHERE line <> '' GROUP BY 1
),
pieces AS (
    SELECT p.*, coalesce(p.arrived_at, p.created_at) AS arrival_time,
           timezone('UTC', p.created_at) AS created_utc,
           unnest(string_split(p.text, ' ')) AS token,
           unnest(range(len(string_split(p.text, ' ')))) AS pos
    FROM posts p WHERE p.text IS NOT NULL
),
terms AS (
    SELECT *, lower(CASE WHEN starts_with(token, '#') THEN substr(token, 2) ELSE token END) AS term
    FROM pieces
),
mentions AS (
    SELECT t.*, l.feel, CAST(year(created_utc) AS INTEGER) AS year, CAST(month(created_utc) AS INTEGER) AS month,
           CAST(day(created_utc) AS INTEGER) AS day, CAST(hour(created_utc) AS INTEGER) AS hour,
           CAST(created_utc AS DATE) AS day_date
    FROM terms t JOIN lexicon l ON t.term = l.term WHERE t.term <> ''
),
located AS (SELECT *, timezone('UTC', date_trunc('hour', created_utc)) AS hour_start FROM mentions)
SELECT grouping(hour_start) = 0 AS by_hour, grouping(lang) = 0 AS by_lang, grouping(client_app) = 0 AS by_client,
       hour_start, lang, client_app, feel, count(*) AS mentions, count(DISTINCT post_id) AS posts,
       count(DISTINCT author_id) AS authors
FROM located GROUP BY feel, CUBE (hour_start, lang, client_app)
