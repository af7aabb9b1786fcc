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
newest AS (
    SELECT coalesce(arrived_at, created_at) AS arrival_time, max(created_at) AS newest FROM posts GROUP BY 1
),
seen AS (
    SELECT arrival_time, max(newest) OVER (
        ORDER BY arrival_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seen FROM newest
),
windows AS (
    SELECT m.feel, s.seen, (epoch_us(m.created_at) // 10000000 + 1 + unnest(range(6))) * 10000000 AS tick_us
    FROM mentions m JOIN seen s USING (arrival_time)
)
SELECT CAST(d.delay_s AS INTEGER) AS delay_s, feel, count(*) AS weight,
       count(*) FILTER (WHERE tick_us <= epoch_us(seen) - CAST(d.delay_s AS BIGINT) * 1000000) AS lost
FROM windows, (SELECT unnest([0, 10, 60, 300, 3600]) AS delay_s) d GROUP BY ALL
