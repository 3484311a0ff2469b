-- Users, movies, ratings, possible pairs, density and sparsity of clean ratings.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
)
SELECT n_users, n_items, n_ratings, n_users * n_items AS possible,
       n_ratings / (n_users * n_items) AS density, 1 - n_ratings / (n_users * n_items) AS sparsity
FROM (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_items, count(*) AS n_ratings FROM clean)
