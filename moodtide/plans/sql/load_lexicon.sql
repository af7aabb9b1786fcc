WITH lexicon AS (
    SELECT lower(string_split(line, ',')[1]) AS term,
           arg_max(lower(string_split(line, ',')[2]), line_no) AS feel,
           CAST(max(line_no) AS INTEGER) AS line_no
    FROM lexicon_lines WHERE line <> '' GROUP BY 1
)
SELECT term, feel, line_no FROM lexicon
