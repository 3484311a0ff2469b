-- Low, middle and high annual salaries per agency and year.
WITH s AS (SELECT agency_name, fiscal_year, try_cast(nullif(trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r'), '') AS DOUBLE) AS salary FROM payroll WHERE pay_basis = 'per Annum'),
b AS (SELECT agency_name, fiscal_year, count(*) FILTER (WHERE salary < 50000) AS low,
             count(*) FILTER (WHERE salary >= 50000 AND salary < 100000) AS mid, count(*) FILTER (WHERE salary >= 100000) AS high
      FROM s WHERE salary > 1 GROUP BY ALL)
SELECT agency_name, fiscal_year, band, n, n / (low + mid + high) AS share
FROM (SELECT *, unnest(['low', 'mid', 'high']) AS band, unnest([low, mid, high]) AS n FROM b)
