-- Per user, runs of liked ratings between non-liked ones in time order; m misses give m + 1 streaks.
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
),
o AS (
  SELECT user_id, rating >= 4 AS hit,
         coalesce(sum(CASE WHEN rating >= 4 THEN 0 ELSE 1 END) OVER (
           PARTITION BY user_id ORDER BY ts, movie_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS streak
  FROM clean
),
m AS (SELECT user_id, count(*) FILTER (WHERE NOT hit) + 1 AS n_streaks FROM o GROUP BY user_id),
s AS (SELECT user_id, unnest(range(1, n_streaks + 1)) AS streak FROM m),
cnt AS (SELECT user_id, streak, count(*) FILTER (WHERE hit) AS length FROM o GROUP BY user_id, streak)
SELECT s.user_id, CAST(s.streak AS INTEGER) AS streak, CAST(coalesce(cnt.length, 0) AS INTEGER) AS length
FROM s LEFT JOIN cnt USING (user_id, streak)
