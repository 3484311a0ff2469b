-- Share of each cuisine's visits that cite each violation, and its spread.
WITH r AS (SELECT DISTINCT camis, inspection_date, cuisine, violation_code FROM inspections WHERE inspection_date <> '01/01/1900'),
n AS (SELECT cuisine, count(DISTINCT (camis, inspection_date)) AS visits FROM r GROUP BY 1),
c AS (SELECT DISTINCT violation_code FROM r WHERE violation_code IS NOT NULL),
t AS (SELECT n.cuisine, c.violation_code, n.visits,
             (SELECT count(*) FROM r WHERE r.cuisine = n.cuisine AND r.violation_code = c.violation_code) AS n_true FROM n, c)
SELECT cuisine, violation_code, n_true, visits - n_true AS n_false, n_true / visits AS rate,
       stddev_samp(n_true / visits) OVER (PARTITION BY violation_code) AS rate_sd
FROM t
