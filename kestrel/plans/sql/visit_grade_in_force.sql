-- Letter grade in force at every inspection visit.
WITH v AS (
  SELECT camis, strptime(inspection_date, '%m/%d/%Y')::DATE AS visit_date, max(grade) FILTER (grade IN ('A', 'B', 'C')) AS own_grade
  FROM inspections WHERE inspection_date <> '01/01/1900' GROUP BY ALL
)
SELECT a.camis, a.visit_date, a.own_grade, b.own_grade AS grade_in_force, b.visit_date AS graded_on
FROM v a ASOF LEFT JOIN (SELECT * FROM v WHERE own_grade IS NOT NULL) b ON a.camis = b.camis AND a.visit_date >= b.visit_date
