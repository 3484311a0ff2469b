-- Per agency: rows, rows with overtime, their share, overtime paid and mean overtime hours.
WITH p AS (SELECT agency_name, CASE WHEN trim(replace(replace(ot_hours, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(ot_hours, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END AS ot, CASE WHEN trim(replace(replace(total_ot_paid, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(total_ot_paid, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END AS paid FROM payroll)
SELECT agency_name, count(*) AS n_rows, count(*) FILTER (WHERE ot > 0) AS n_overtime,
       count(*) FILTER (WHERE ot > 0) / count(*) AS overtime_rate, sum(paid) AS total_ot_paid,
       avg(ot) FILTER (WHERE ot > 0) AS mean_ot_hours
FROM p GROUP BY agency_name
