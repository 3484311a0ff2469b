-- One dense tag-relevance vector per movie over the sorted tag list; repeated pairs averaged, gaps 0.
WITH tags AS (SELECT list_sort(list(DISTINCT tag)) AS tl FROM tag_genome),
cell AS (SELECT movie_id, tag, avg(CAST(relevance AS DOUBLE)) AS v FROM tag_genome GROUP BY movie_id, tag),
vec AS (
  SELECT c.movie_id, list_transform(any_value(t.tl), lambda x: coalesce(map_extract_value(map(list(c.tag), list(c.v)), x), 0.0)) AS vector,
         CAST(count(*) AS INTEGER) AS n_tags
  FROM cell c CROSS JOIN tags t GROUP BY c.movie_id
)
SELECT movie_id, vector, n_tags FROM vec
