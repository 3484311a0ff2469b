-- Raw ratings rows breaking each data rule of the ratings table.
WITH t AS (SELECT count(*) AS total_rows FROM ratings)
SELECT 'null_rating' AS rule, (SELECT count(*) FROM ratings WHERE rating IS NULL) AS violations, total_rows FROM t
UNION ALL SELECT 'bad_rating', (SELECT count(*) FROM ratings WHERE rating IS NOT NULL
  AND NOT (rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2))), total_rows FROM t
UNION ALL SELECT 'unknown_movie', (SELECT count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)), total_rows FROM t
UNION ALL SELECT 'repeated_row', total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)), total_rows FROM t
UNION ALL SELECT 'repeated_pair', total_rows - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings)), total_rows FROM t
