-- Per movie, mean clean rating since 1 January of the year of its latest rating (UTC).
WITH clean AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings r
    WHERE r.rating IS NOT NULL AND r.rating >= 0.5 AND r.rating <= 5.0
      AND r.rating * 2 = floor(r.rating * 2)
      AND r.movie_id IN (SELECT movie_id FROM movies)
  ) WHERE rn = 1
),
l AS (SELECT movie_id, year(CAST(to_timestamp(max(ts)) AT TIME ZONE 'UTC' AS DATE)) AS y FROM clean GROUP BY movie_id)
SELECT c.movie_id, CAST(l.y AS INTEGER) AS year, count(*) AS n, avg(c.rating) AS ytd_mean
FROM clean c JOIN l USING (movie_id)
WHERE c.ts >= epoch(make_date(l.y, 1, 1))
GROUP BY c.movie_id, l.y
