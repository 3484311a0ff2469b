-- Share of clean ratings that are likes (4.0 or more), and of users and movies with a like.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
)
SELECT count(*) FILTER (WHERE rating >= 4) AS n_likes,
       count(*) FILTER (WHERE rating >= 4) / count(*) AS like_share,
       count(DISTINCT user_id) FILTER (WHERE rating >= 4) / count(DISTINCT user_id) AS user_share,
       count(DISTINCT movie_id) FILTER (WHERE rating >= 4) / count(DISTINCT movie_id) AS item_share
FROM clean
