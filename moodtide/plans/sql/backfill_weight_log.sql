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
b AS (SELECT CAST((floor(epoch_us(arrival_time) / 10000000) + 1) * 10 AS BIGINT) AS b, feel, count(*) AS n FROM mentions GROUP BY ALL),
s AS (SELECT b + 10 * i AS t, feel, sum(n) AS weight FROM b, range(0, 6) r(i) GROUP BY ALL),
firsts AS (SELECT feel, min(t) AS first_t FROM s GROUP BY feel),
grid AS (SELECT feel, unnest(range(first_t, (SELECT max(t) FROM s) + 1, 10)) AS t FROM firsts),
logged AS (SELECT DISTINCT CAST(floor(epoch_us(written_at) / 10000000) * 10 AS BIGINT) AS t FROM weight_log)
SELECT to_timestamp(g.t) AS tick, g.feel, CAST(coalesce(s.weight, 0) AS BIGINT) AS weight
FROM grid g LEFT JOIN s USING (t, feel) WHERE g.t NOT IN (SELECT t FROM logged)
