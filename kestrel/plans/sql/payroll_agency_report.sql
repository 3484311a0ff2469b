-- Annual salary count, mean, median and sample sd per agency and fiscal year.
WITH p AS (
  SELECT *, CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', '')) = '' THEN NULL
                 ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', '')) AS DOUBLE) END AS salary0
  FROM payroll
), a AS (
  SELECT *, CASE WHEN salary0 > 1.0 THEN salary0 END AS salary FROM p
)
SELECT agency_name, fiscal_year, count(*) AS n, avg(salary) AS mean_salary, median(salary) AS median_salary,
       CASE WHEN count(*) > 1 THEN stddev_samp(salary) END AS sd_salary
FROM a WHERE pay_basis = 'per Annum' AND salary IS NOT NULL
GROUP BY agency_name, fiscal_year
