SELECT CAST(line_no AS INTEGER) AS line_no, lower(string_split(line, ',')[1]) AS term,
       lower(string_split(line, ',')[2]) AS feel
FROM lexicon_lines WHERE line <> ''
