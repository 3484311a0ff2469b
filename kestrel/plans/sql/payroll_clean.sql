-- Typed payroll rows: money and hours as numbers, placeholder salaries null, leave status in a fixed domain.
SELECT fiscal_year, agency_name, upper(trim(title_description, E' \t\n\r')) AS title_description, work_location_borough,
       CASE WHEN upper(trim(leave_status, E' \t\n\r')) IN ('ACTIVE', 'CEASED', 'ON LEAVE', 'SEASONAL', 'ON SEPARATION LEAVE')
            THEN upper(trim(leave_status, E' \t\n\r')) ELSE 'UNKNOWN' END AS leave_status,
       pay_basis, try_strptime(agency_start_date, '%m/%d/%Y')::DATE AS agency_start_date,
       CASE WHEN CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END > 1.0 THEN CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END END AS base_salary,
       CASE WHEN trim(replace(replace(regular_hours, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(regular_hours, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END AS regular_hours, CASE WHEN trim(replace(replace(regular_gross_paid, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(regular_gross_paid, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END AS regular_gross_paid,
       CASE WHEN trim(replace(replace(ot_hours, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(ot_hours, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END AS ot_hours, CASE WHEN trim(replace(replace(total_ot_paid, '$', ''), ',', ''), E' \t\n\r') = '' THEN NULL ELSE TRY_CAST(trim(replace(replace(total_ot_paid, '$', ''), ',', ''), E' \t\n\r') AS DOUBLE) END AS total_ot_paid
FROM payroll
