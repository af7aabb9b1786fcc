WITH lexicon AS (
    SELECT lower(string_split(line, ',')[1]) AS term,
           arg_max(lower(string_split(line, ',')[2]), line_no) AS feel,
           CAST(max(line_no) AS INTEGER) AS line_no
    FROM lexicon_lines WHERE line <> '' GROUP BY 1
),
rows AS (SELECT row_number() OVER () AS row_id, CAST(timezone('UTC', created_at) AS DATE) AS day, text FROM posts),
toks AS (SELECT row_id, day, unnest(string_split(text, ' ')) AS token FROM rows WHERE text IS NOT NULL),
hit AS (SELECT DISTINCT row_id FROM toks JOIN lexicon l
        ON lower(CASE WHEN starts_with(token, '#') THEN substr(token, 2) ELSE token END) = l.term WHERE l.term <> '')
SELECT day, count(*) AS posts, count(hit.row_id) AS matched, count(hit.row_id) / count(*) AS share
FROM rows LEFT JOIN hit USING (row_id) GROUP BY day
