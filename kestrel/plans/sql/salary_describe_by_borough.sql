-- Count, mean, sd, quartiles, IQR and range of annual salaries per work borough.
WITH a AS (SELECT work_location_borough, CASE WHEN CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END > 1.0 THEN CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END END AS s
           FROM payroll WHERE pay_basis = 'per Annum')
SELECT work_location_borough, count(*) AS n, avg(s) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(s) END AS sd, min(s) AS min,
       quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q3,
       quantile_cont(s, 0.75) - quantile_cont(s, 0.25) AS iqr, max(s) AS max
FROM a WHERE s IS NOT NULL GROUP BY work_location_borough
