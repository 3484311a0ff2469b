-- Lexicon words of each business's reviews in blocks of 80.
WITH r AS (SELECT DISTINCT * FROM reviews),
w AS (SELECT review_id, business_id, row_number() OVER (PARTITION BY business_id ORDER BY review_date, review_id) // 80 AS block,
             regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*') AS words FROM r),
c AS (SELECT *, len(list_filter(words, lambda w: w IN ('good', 'great', 'nice', 'friendly', 'fresh', 'tasty', 'excellent', 'amazing', 'love', 'best'))) AS pos,
             len(list_filter(words, lambda w: w IN ('bad', 'awful', 'slow', 'rude', 'cold', 'dirty', 'terrible', 'bland', 'hate', 'worst'))) AS neg FROM w)
SELECT business_id, block, count(*) AS n_reviews, sum(pos + neg) AS n_scored, sum(pos - neg) AS sentiment FROM c GROUP BY ALL
