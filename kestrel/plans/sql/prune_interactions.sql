-- Clean ratings of the 2,000 most-rated movies, then of users with 20 rows left, then of movies with 5 left.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
),
top AS (SELECT movie_id FROM clean GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 2000),
s1 AS (SELECT * FROM clean WHERE movie_id IN (SELECT movie_id FROM top)),
s2 AS (SELECT * FROM s1 WHERE user_id IN (SELECT user_id FROM s1 GROUP BY user_id HAVING count(*) >= 20)),
s3 AS (SELECT * FROM s2 WHERE movie_id IN (SELECT movie_id FROM s2 GROUP BY movie_id HAVING count(*) >= 5))
SELECT user_id, movie_id, rating FROM s3
