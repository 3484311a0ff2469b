-- The ten titles with the highest mean annual salary among titles with at least 50 annual rows.
WITH a AS (SELECT upper(trim(title_description, E' \t\n\r')) AS title,
                  CASE WHEN CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END > 1.0 THEN CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END END AS salary
           FROM payroll WHERE pay_basis = 'per Annum'),
p AS (SELECT title, count(*) AS n, avg(salary) AS mean_salary FROM a WHERE salary IS NOT NULL GROUP BY title HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY mean_salary DESC, n DESC, title) AS INTEGER) AS rank, title, n, mean_salary
FROM p ORDER BY rank LIMIT 10
