-- Precision, recall and binary NDCG at 5, 10 and 20 over held-out movies ranked by the bias baseline.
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
p AS (
  SELECT t.user_id, t.movie_id, t.rating >= 4 AS rel,
         round(least(greatest(mu + coalesce(um - mu, 0) + coalesce(im - mu, 0), 0.5), 5.0), 9) AS pred
  FROM test t CROSS JOIN mu LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie_id)
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pred DESC, movie_id) AS pos,
             count(*) OVER (PARTITION BY user_id) AS n, count(*) FILTER (WHERE rel) OVER (PARTITION BY user_id) AS nrel FROM p),
k AS (SELECT unnest([5, 10, 20]) AS k),
u AS (
  SELECT k.k, r.user_id, any_value(least(k.k, r.n)) AS kk, any_value(r.nrel) AS nrel,
         count(*) FILTER (WHERE r.rel AND r.pos <= least(k.k, r.n)) AS hits,
         coalesce(sum(1 / log2(r.pos + 1)) FILTER (WHERE r.rel AND r.pos <= least(k.k, r.n)), 0) AS dcg
  FROM r CROSS JOIN k WHERE r.nrel > 0 GROUP BY k.k, r.user_id
),
ideal AS (SELECT u.*, (SELECT sum(1 / log2(i + 1)) FROM range(1, CAST(least(u.kk, u.nrel) AS BIGINT) + 1) t(i)) AS idcg FROM u)
SELECT CAST(k AS INTEGER) AS k, avg(hits / kk) AS precision, avg(hits / nrel) AS recall, avg(dcg / idcg) AS ndcg, count(*) AS n_users
FROM ideal GROUP BY k
