-- Mean lexicon polarity and share of scored reviews per star level.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
w AS (SELECT stars, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*') AS ws FROM r),
s AS (SELECT stars,
             len(list_filter(ws, lambda x: list_contains(['good','great','nice','friendly','fresh','tasty','excellent','amazing','love','best'], x))) AS p,
             len(list_filter(ws, lambda x: list_contains(['bad','awful','slow','rude','cold','dirty','terrible','bland','hate','worst'], x))) AS n
      FROM w)
SELECT stars, count(*) AS n_reviews, avg(p - n) AS mean_polarity, avg(CASE WHEN p + n > 0 THEN 1.0 ELSE 0.0 END) AS scored_share
FROM s GROUP BY stars
