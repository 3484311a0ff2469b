-- Lines of all reports in order, numbered through, with the number of headings so far.
WITH d AS (SELECT DISTINCT file_id, line_no, line FROM report_lines),
n AS (SELECT row_number() OVER (ORDER BY file_id, line_no) AS i, regexp_replace(line, E'\r$', '') AS line FROM d)
SELECT i AS line_no, count(*) FILTER (WHERE ltrim(line, ' ') LIKE 'Pair%') OVER (ORDER BY i) AS page, line FROM n
