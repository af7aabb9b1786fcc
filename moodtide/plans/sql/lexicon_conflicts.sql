WITH e AS (
    SELECT line_no, lower(string_split(line, ',')[1]) AS term, lower(string_split(line, ',')[2]) AS feel
    FROM lexicon_lines WHERE line <> ''
)
SELECT term, CAST(count(*) AS INTEGER) AS lines, list_sort(list_distinct(list(feel))) AS feels,
       arg_max(feel, line_no) AS winner, len(list_distinct(list(feel))) > 1 AS conflict
FROM e GROUP BY term HAVING count(*) >= 2
