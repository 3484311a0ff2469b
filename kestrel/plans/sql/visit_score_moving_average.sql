-- Per restaurant, mean score of each scored visit and the five scored visits before it.
WITH d AS (
  SELECT DISTINCT * FROM inspections
), v AS (
  SELECT *, CASE WHEN inspection_date <> '01/01/1900' THEN strptime(inspection_date, '%m/%d/%Y')::DATE END AS visit,
         nullif(trim(violation_code), '') IS NOT NULL AS has_code
  FROM d
),
s AS (SELECT camis, visit, max(score) AS score FROM v WHERE visit IS NOT NULL AND score IS NOT NULL GROUP BY camis, visit)
SELECT camis, visit AS inspection_date, score,
       CASE WHEN count(*) OVER w = 6 THEN avg(score) OVER w END AS moving_avg
FROM s WINDOW w AS (PARTITION BY camis ORDER BY visit ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
