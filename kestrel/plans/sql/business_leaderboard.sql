-- Top ten businesses by mean stars among those with at least 20 distinct reviews.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
p AS (SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars FROM r GROUP BY business_id HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY mean_stars DESC, n_reviews DESC, business_id) AS INTEGER) AS rank,
       p.business_id, b.name, n_reviews, mean_stars
FROM p LEFT JOIN businesses b USING (business_id)
ORDER BY rank LIMIT 10
