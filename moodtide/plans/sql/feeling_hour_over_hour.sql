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
h AS (SELECT feel, date_trunc('hour', created_utc) AS hs, count(*) AS weight FROM mentions GROUP BY ALL),
span AS (SELECT feel, min(hs) AS lo, max(hs) AS hi FROM h GROUP BY feel),
grid AS (SELECT feel, unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hs FROM span),
f AS (SELECT g.feel, g.hs, CAST(coalesce(h.weight, 0) AS BIGINT) AS weight FROM grid g LEFT JOIN h USING (feel, hs))
SELECT feel, timezone('UTC', hs) AS hour_start, weight,
       CAST(coalesce(lag(weight) OVER (PARTITION BY feel ORDER BY hs), 0) AS BIGINT) AS prev_weight,
       weight - CAST(coalesce(lag(weight) OVER (PARTITION BY feel ORDER BY hs), 0) AS BIGINT) AS change
FROM f
