-- Keyed holdout of clean ratings: test when (user_id*31 + movie_id) mod 5 = 0.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
)
SELECT user_id, movie_id, rating,
       CASE WHEN (user_id * 31 + movie_id) % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM clean
