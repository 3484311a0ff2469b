-- Review stars by the inspection grade in force on the day of the review, for names that one business and one restaurant share.
WITH b AS (
  SELECT lower(regexp_replace(trim(name, E' \t\n\r'), '\s+', ' ', 'g')) AS k, min(business_id) AS business_id
  FROM businesses GROUP BY k HAVING count(DISTINCT business_id) = 1
),
i AS (
  SELECT lower(regexp_replace(trim(dba, E' \t\n\r'), '\s+', ' ', 'g')) AS k, min(camis) AS camis
  FROM inspections GROUP BY k HAVING count(DISTINCT camis) = 1
),
v AS (
  SELECT camis, strptime(inspection_date, '%m/%d/%Y')::DATE AS visit, max(grade) FILTER (grade IN ('A', 'B', 'C')) AS own
  FROM inspections WHERE inspection_date <> '01/01/1900' GROUP BY ALL
),
r AS (
  SELECT DISTINCT r.review_id, r.business_id, r.stars, i.camis, CAST(r.review_date AS TIMESTAMP)::DATE AS day
  FROM reviews r JOIN b USING (business_id) JOIN i ON b.k = i.k
)
SELECT (SELECT arg_max(v.own, v.visit) FROM v WHERE v.camis = r.camis AND v.visit <= r.day AND v.own IS NOT NULL) AS grade,
       count(DISTINCT business_id) AS n_places, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM r GROUP BY grade
