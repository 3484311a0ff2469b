-- Clean ratings of all rows against those of the rows before 2024 (UTC).
WITH valid AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  WHERE rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2) AND movie_id IN (SELECT movie_id FROM movies)),
later AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
earlier AS (
  SELECT * FROM valid WHERE ts < epoch(TIMESTAMP '2024-01-01')
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1)
SELECT l.user_id, l.movie_id, CASE WHEN e.user_id IS NULL THEN 'added' ELSE 'changed' END AS status,
       e.rating AS old_rating, l.rating AS new_rating, e.ts AS old_ts, l.ts AS new_ts, e.rating = l.rating AS same_rating
FROM later l LEFT JOIN earlier e USING (user_id, movie_id)
WHERE e.user_id IS NULL OR e.rating <> l.rating OR e.ts <> l.ts
