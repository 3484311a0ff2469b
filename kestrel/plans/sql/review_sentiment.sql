-- Words, positive and negative lexicon words, and their difference per distinct review.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
w AS (SELECT review_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*') AS ws FROM r)
SELECT review_id, CAST(len(ws) AS INTEGER) AS n_words,
       CAST(len(list_filter(ws, lambda x: list_contains(['good','great','nice','friendly','fresh','tasty','excellent','amazing','love','best'], x))) AS INTEGER) AS n_pos,
       CAST(len(list_filter(ws, lambda x: list_contains(['bad','awful','slow','rude','cold','dirty','terrible','bland','hate','worst'], x))) AS INTEGER) AS n_neg,
       CAST(len(list_filter(ws, lambda x: list_contains(['good','great','nice','friendly','fresh','tasty','excellent','amazing','love','best'], x)))
          - len(list_filter(ws, lambda x: list_contains(['bad','awful','slow','rude','cold','dirty','terrible','bland','hate','worst'], x))) AS INTEGER) AS polarity
FROM w
