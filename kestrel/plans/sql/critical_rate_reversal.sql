-- Critical rates of chain and independent restaurants per borough and overall.
WITH d AS (SELECT DISTINCT * FROM inspections WHERE nullif(trim(violation_code), '') IS NOT NULL),
names AS (SELECT upper(trim(dba, E' \t\n\r')) AS name, count(DISTINCT camis) > 1 AS chain FROM d GROUP BY 1),
v AS (SELECT d.*, n.chain FROM d JOIN names n ON upper(trim(d.dba, E' \t\n\r')) = n.name)
SELECT chain, boro, count(*) AS n_violations, count(*) FILTER (WHERE critical_flag = 'Critical') AS n_critical,
       count(*) FILTER (WHERE critical_flag = 'Critical') / count(*) AS rate
FROM v GROUP BY GROUPING SETS ((chain, boro), (chain))
