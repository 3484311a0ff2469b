-- Businesses matched to inspected restaurants by trimmed, lower-cased, space-collapsed name.
WITH n AS (SELECT DISTINCT lower(regexp_replace(trim(dba, E' \t\n\r'), '\s+', ' ', 'g')) AS k, camis FROM inspections)
SELECT b.business_id, n.camis
FROM businesses b LEFT JOIN n ON lower(regexp_replace(trim(b.name, E' \t\n\r'), '\s+', ' ', 'g')) = n.k
