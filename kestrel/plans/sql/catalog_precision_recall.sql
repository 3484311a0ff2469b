-- Hits of each user's baseline top ten unseen movies among the movies they liked in the holdout.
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
cand AS (
  SELECT u.user_id, i.movie_id,
         round(least(greatest(mu + (u.um - mu) + (i.im - mu), 0.5), 5.0), 9) AS score
  FROM bu u CROSS JOIN bi i CROSS JOIN mu
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.movie_id = i.movie_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM cand),
top AS (SELECT user_id, movie_id FROM ranked WHERE rank <= 10),
rel AS (SELECT user_id, movie_id FROM test WHERE rating >= 4),
per AS (
  SELECT user_id, count(*) AS nrel, count(*) FILTER (WHERE (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM top)) AS hits
  FROM rel GROUP BY user_id
)
SELECT avg(hits / 10) AS precision_at_10, avg(hits / nrel) AS recall_at_10, count(*) AS n_users FROM per
