-- Mean pairwise genre Jaccard distance and mean score of each train user's ten best unseen movies.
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
g AS (SELECT movie_id, CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
                            ELSE list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> '')) END AS gs FROM movies),
top AS (SELECT r.user_id, r.rank, r.score, coalesce(g.gs, []::VARCHAR[]) AS gs FROM ranked r LEFT JOIN g USING (movie_id) WHERE r.rank <= 10),
pairs AS (
  SELECT a.user_id,
         CASE WHEN len(list_distinct(list_concat(a.gs, b.gs))) = 0 THEN 0.0
              ELSE 1 - len(list_intersect(a.gs, b.gs)) / len(list_distinct(list_concat(a.gs, b.gs))) END AS d
  FROM top a JOIN top b ON a.user_id = b.user_id AND a.rank < b.rank
)
SELECT t.user_id, CAST(count(*) AS INTEGER) AS n_items,
       coalesce((SELECT avg(d) FROM pairs p WHERE p.user_id = t.user_id), 0.0) AS diversity, avg(score) AS mean_score
FROM top t GROUP BY t.user_id
