-- Daily clean-rating counts and their mean over the day and the six days with ratings before it.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
),
d AS (SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_ratings FROM clean GROUP BY 1)
SELECT day, n_ratings,
       CASE WHEN count(*) OVER w = 7 THEN avg(n_ratings) OVER w END AS moving_avg
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
