-- Each user's ratings of the 50 most-rated movies, missing ones filled with the rounded bias baseline.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
),
pop AS (SELECT movie_id FROM clean GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 50),
mu AS (SELECT avg(rating) AS mu FROM clean),
bu AS (SELECT user_id, avg(rating) AS um FROM clean GROUP BY user_id),
bi AS (SELECT movie_id, avg(rating) AS im FROM clean GROUP BY movie_id),
grid AS (SELECT u.user_id, p.movie_id FROM (SELECT DISTINCT user_id FROM clean) u CROSS JOIN pop p)
SELECT g.user_id, g.movie_id,
       coalesce(CAST(c.rating AS DOUBLE), round_even(least(greatest(mu + (um - mu) + (im - mu), 1.0), 5.0), 0)) AS rating,
       c.rating IS NULL AS imputed
FROM grid g CROSS JOIN mu JOIN bu USING (user_id) JOIN bi USING (movie_id)
LEFT JOIN clean c USING (user_id, movie_id)
