-- Zero-filled counts of each restaurant's latest letter grade per borough, with totals.
WITH d AS (SELECT DISTINCT * FROM inspections),
v AS (SELECT *, CASE WHEN inspection_date <> '01/01/1900' THEN strptime(inspection_date, '%m/%d/%Y')::DATE END AS visit FROM d),
g AS (
  SELECT camis, grade, boro FROM (
    SELECT camis, grade, boro, row_number() OVER (PARTITION BY camis ORDER BY visit DESC, grade DESC, grade_date DESC, boro DESC) AS rn
    FROM v WHERE visit IS NOT NULL AND grade IN ('A', 'B', 'C')
  ) WHERE rn = 1
)
SELECT boro, count(*) FILTER (WHERE grade = 'A') AS a, count(*) FILTER (WHERE grade = 'B') AS b,
       count(*) FILTER (WHERE grade = 'C') AS c, count(*) AS total
FROM g GROUP BY boro
