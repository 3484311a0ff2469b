-- Cosine between businesses over zero-filled user columns of mean stars.
WITH r AS (SELECT user_id, business_id, avg(stars) AS r FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY ALL),
n AS (SELECT business_id, sqrt(sum(r * r)) AS nrm FROM r GROUP BY business_id),
d AS (SELECT a.business_id AS business_a, b.business_id AS business_b, sum(a.r * b.r) AS dot
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY ALL)
SELECT business_a, business_b, dot / (na.nrm * nb.nrm) AS similarity
FROM d JOIN n na ON na.business_id = business_a JOIN n nb ON nb.business_id = business_b
