-- Scaled bias-baseline prediction blended 0.7 to 0.3 with profile-to-movie tag cosine for every held-out pair.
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
tags AS (SELECT list_sort(list(DISTINCT tag)) AS tl FROM tag_genome),
cell AS (SELECT movie_id, tag, avg(CAST(relevance AS DOUBLE)) AS v FROM tag_genome GROUP BY movie_id, tag),
vec AS (
  SELECT c.movie_id, list_transform(any_value(t.tl), lambda x: coalesce(map_extract_value(map(list(c.tag), list(c.v)), x), 0.0)) AS vector
  FROM cell c CROSS JOIN tags t GROUP BY c.movie_id
),
liked AS (SELECT t.user_id, v.vector FROM train t JOIN vec v USING (movie_id) WHERE t.rating >= 4),
cells AS (SELECT user_id, unnest(generate_series(1, len(vector))) AS pos, unnest(vector) AS x FROM liked),
nl AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id HAVING count(*) >= 3),
prof AS (
  SELECT c.user_id, list(s / n_liked ORDER BY pos) AS profile, any_value(n_liked) AS n_liked
  FROM (SELECT user_id, pos, sum(x) AS s FROM cells GROUP BY user_id, pos) c JOIN nl USING (user_id)
  GROUP BY c.user_id
),
mu AS (SELECT avg(rating) AS mu FROM train),
bu AS (SELECT user_id, avg(rating) AS um FROM train GROUP BY user_id),
bi AS (SELECT movie_id, avg(rating) AS im FROM train GROUP BY movie_id),
p AS (
  SELECT t.user_id, t.movie_id,
         (least(greatest(mu + coalesce(um - mu, 0) + coalesce(im - mu, 0), 0.5), 5.0) - 0.5) / 4.5 AS pred_scaled,
         pr.profile, v.vector
  FROM test t CROSS JOIN mu LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie_id)
  LEFT JOIN prof pr USING (user_id) LEFT JOIN vec v USING (movie_id)
),
c AS (
  SELECT *, CASE WHEN profile IS NOT NULL AND vector IS NOT NULL
                      AND list_dot_product(profile, profile) > 0 AND list_dot_product(vector, vector) > 0
                 THEN least(greatest(list_dot_product(profile, vector) / (sqrt(list_dot_product(profile, profile)) * sqrt(list_dot_product(vector, vector))), 0.0), 1.0)
            END AS genome_cosine
  FROM p
)
SELECT user_id, movie_id, pred_scaled, genome_cosine,
       CASE WHEN genome_cosine IS NULL THEN pred_scaled ELSE 0.7 * pred_scaled + 0.3 * genome_cosine END AS hybrid
FROM c
