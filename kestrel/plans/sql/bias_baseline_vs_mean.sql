-- Global mean against the clipped user-and-movie bias baseline on the keyed holdout.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
),
train AS (SELECT * FROM clean WHERE (user_id * 31 + movie_id) % 5 <> 0),
test AS (SELECT * FROM clean WHERE (user_id * 31 + movie_id) % 5 = 0),
mu AS (SELECT avg(rating) AS mu FROM train),
bu AS (SELECT user_id, avg(rating) AS um FROM train GROUP BY user_id),
bi AS (SELECT movie_id, avg(rating) AS im FROM train GROUP BY movie_id),
scored AS (
  SELECT t.rating, mu.mu,
         least(greatest(mu.mu + coalesce(bu.um - mu.mu, 0) + coalesce(bi.im - mu.mu, 0), 0.5), 5.0) AS pred
  FROM test t CROSS JOIN mu LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie_id)
),
m AS (
  SELECT count(*) AS n_test, sqrt(avg((rating - mu) ^ 2)) AS rmse_mean, avg(abs(rating - mu)) AS mae_mean,
         sqrt(avg((rating - pred) ^ 2)) AS rmse_base, avg(abs(rating - pred)) AS mae_base FROM scored
)
SELECT 'global_mean' AS model, n_test, rmse_mean AS rmse, mae_mean AS mae, 0.0 AS gain_pct FROM m
UNION ALL
SELECT 'baseline', n_test, rmse_base, mae_base, 100 * (1 - rmse_base / rmse_mean) FROM m
