-- Count and mean of valid ratings per UTC day, exact repeated rows once.
WITH v AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2))
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM v GROUP BY 1
