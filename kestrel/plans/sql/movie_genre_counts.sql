-- Catalogue movies and clean ratings per genre.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
),
g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movies WHERE genres <> '(no genres listed)'
)
SELECT g.genre, count(DISTINCT g.movie_id) AS n_movies, count(c.rating) AS n_ratings, avg(c.rating) AS mean_rating
FROM g LEFT JOIN clean c USING (movie_id)
WHERE g.genre <> ''
GROUP BY g.genre
