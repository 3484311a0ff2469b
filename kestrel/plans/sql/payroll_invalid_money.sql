-- Null, empty, invalid and placeholder counts of each money or hours column.
SELECT 'base_salary' AS "column", count(*) FILTER (WHERE base_salary IS NULL) AS n_null,
       count(*) FILTER (WHERE trim(base_salary, E' \t\n\r') = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(base_salary, '[^0-9.\-$, ]')) AS n_invalid,
       count(*) FILTER (WHERE CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END <= 1.0) AS n_placeholder FROM payroll
UNION ALL SELECT 'regular_hours', count(*) FILTER (WHERE regular_hours IS NULL), count(*) FILTER (WHERE trim(regular_hours, E' \t\n\r') = ''), count(*) FILTER (WHERE regexp_matches(regular_hours, '[^0-9.\-$, ]')), 0 FROM payroll
UNION ALL SELECT 'regular_gross_paid', count(*) FILTER (WHERE regular_gross_paid IS NULL), count(*) FILTER (WHERE trim(regular_gross_paid, E' \t\n\r') = ''), count(*) FILTER (WHERE regexp_matches(regular_gross_paid, '[^0-9.\-$, ]')), 0 FROM payroll
UNION ALL SELECT 'ot_hours', count(*) FILTER (WHERE ot_hours IS NULL), count(*) FILTER (WHERE trim(ot_hours, E' \t\n\r') = ''), count(*) FILTER (WHERE regexp_matches(ot_hours, '[^0-9.\-$, ]')), 0 FROM payroll
UNION ALL SELECT 'total_ot_paid', count(*) FILTER (WHERE total_ot_paid IS NULL), count(*) FILTER (WHERE trim(total_ot_paid, E' \t\n\r') = ''), count(*) FILTER (WHERE regexp_matches(total_ot_paid, '[^0-9.\-$, ]')), 0 FROM payroll
