-- Violation rows and critical share per cuisine.
WITH d AS (
  SELECT DISTINCT * FROM inspections
), v AS (
  SELECT *, CASE WHEN inspection_date <> '01/01/1900' THEN strptime(inspection_date, '%m/%d/%Y')::DATE END AS visit,
         nullif(trim(violation_code), '') IS NOT NULL AS has_code
  FROM d
)
SELECT cuisine, count(*) AS n_violations, count(*) FILTER (WHERE critical_flag = 'Critical') AS n_critical,
       count(*) FILTER (WHERE critical_flag = 'Critical') / count(*) AS critical_rate
FROM v WHERE has_code GROUP BY cuisine
