-- Every distinct violation row dated on its restaurant's latest visit.
WITH d AS (SELECT DISTINCT * FROM inspections),
v AS (SELECT *, CASE WHEN inspection_date <> '01/01/1900' THEN strptime(inspection_date, '%m/%d/%Y')::DATE END AS visit FROM d)
SELECT camis, visit AS inspection_date, violation_code, critical_flag, score, grade
FROM v WHERE visit IS NOT NULL AND visit = (SELECT max(visit) FROM v v2 WHERE v2.camis = v.camis)
