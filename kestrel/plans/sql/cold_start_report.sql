-- Held-out ratings whose user or movie never occurs in training.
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
t AS (
  SELECT user_id, movie_id,
         user_id IN (SELECT user_id FROM train) AS ku,
         movie_id IN (SELECT movie_id FROM train) AS ki
  FROM test
)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE ki) AS known_item_rows,
       count(*) FILTER (WHERE NOT ki) AS unknown_item_rows, count(*) FILTER (WHERE ku AND ki) AS known_both_rows,
       count(*) FILTER (WHERE ku AND ki) / count(*) AS coverage,
       count(DISTINCT user_id) FILTER (WHERE NOT ku) AS unseen_users,
       count(DISTINCT movie_id) FILTER (WHERE NOT ki) AS unseen_items
FROM t
