-- Regular and overtime hours and pay per agency and year.
WITH p AS (
  SELECT agency_name, fiscal_year, unnest(['regular', 'overtime']) AS component,
         unnest([regular_hours, ot_hours]) AS h, unnest([regular_gross_paid, total_ot_paid]) AS m FROM payroll
), s AS (
  SELECT agency_name, fiscal_year, component,
         coalesce(sum(TRY_CAST(trim(translate(h, '$,', ''), E' \t\n\r') AS DOUBLE)), 0) AS hours,
         coalesce(sum(TRY_CAST(trim(translate(m, '$,', ''), E' \t\n\r') AS DOUBLE)), 0) AS pay
  FROM p GROUP BY ALL
)
SELECT *, pay / nullif(hours, 0) AS pay_per_hour, pay / nullif(sum(pay) OVER (PARTITION BY agency_name, fiscal_year), 0) AS pay_share FROM s
