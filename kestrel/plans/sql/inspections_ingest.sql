-- The typed inspection table: dates parsed, sentinel and empty text as null, critical as a boolean.
WITH d AS (SELECT DISTINCT * FROM inspections)
SELECT camis, nullif(trim(dba, E' \t\n\r'), '') AS dba, nullif(boro, '') AS boro, nullif(cuisine, '') AS cuisine,
       CASE WHEN inspection_date <> '01/01/1900' THEN try_strptime(nullif(trim(inspection_date), ''), '%m/%d/%Y')::DATE END AS inspection_date,
       CASE WHEN trim(violation_code) <> '' THEN violation_code END AS violation_code,
       CASE critical_flag WHEN 'Critical' THEN true WHEN 'Not Critical' THEN false END AS critical,
       score, CASE WHEN trim(grade) <> '' THEN grade END AS grade,
       try_strptime(nullif(trim(grade_date), ''), '%m/%d/%Y')::DATE AS grade_date,
       CASE WHEN trim(inspection_type) <> '' THEN inspection_type END AS inspection_type,
       try_strptime(nullif(trim(record_date), ''), '%m/%d/%Y')::DATE AS record_date
FROM d
