-- One row per word occurrence of each distinct review, with its 1-based position.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
w AS (SELECT review_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*') AS ws FROM r)
SELECT review_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS position, unnest(ws) AS word FROM w
