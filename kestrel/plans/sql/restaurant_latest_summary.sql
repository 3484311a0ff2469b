-- One row per restaurant: latest visit, latest letter grade and its date, and counts.
WITH d AS (
  SELECT DISTINCT * FROM inspections
), v AS (
  SELECT *, CASE WHEN inspection_date <> '01/01/1900' THEN strptime(inspection_date, '%m/%d/%Y')::DATE END AS visit,
         nullif(trim(violation_code), '') IS NOT NULL AS has_code
  FROM d
),
g AS (
  SELECT camis, grade, grade_date FROM (
    SELECT camis, grade, strptime(grade_date, '%m/%d/%Y')::DATE AS grade_date,
           row_number() OVER (PARTITION BY camis ORDER BY visit DESC, grade DESC, grade_date DESC) AS rn
    FROM v WHERE visit IS NOT NULL AND grade IN ('A', 'B', 'C')
  ) WHERE rn = 1
)
SELECT v.camis, max(upper(trim(dba))) AS dba, max(visit) AS last_visit, any_value(g.grade) AS latest_grade,
       any_value(g.grade_date) AS latest_grade_date, count(DISTINCT visit) AS n_visits,
       count(*) FILTER (WHERE visit IS NOT NULL) AS violation_rows, count(*) FILTER (WHERE has_code) AS n_violations,
       count(*) FILTER (WHERE critical_flag = 'Critical') AS n_critical
FROM v LEFT JOIN g USING (camis)
GROUP BY v.camis
