-- Distinct reviews of restaurants with their timestamps.
WITH b AS (
  SELECT business_id, name,
         list_filter(list_transform(string_split(categories, ','), lambda s: trim(s, E' \t\n\r')), lambda s: s <> '') AS items
  FROM businesses
),
rest AS (
  SELECT business_id, name, list_filter(items, lambda s: s NOT IN ('Restaurants', 'Food')) AS tags FROM b
  WHERE list_contains(items, 'Restaurants') OR list_contains(items, 'Food')
),
r2 AS (SELECT * FROM rest WHERE len(tags) > 0)
SELECT review_id, user_id, business_id, stars, CAST(review_date AS TIMESTAMP) AS review_ts
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) WHERE business_id IN (SELECT business_id FROM r2)
