-- Restaurants carrying each cleaned category tag, and their share of all restaurants.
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
SELECT tag, count(*) AS n_businesses, count(*) / (SELECT count(*) FROM r2) AS share
FROM (SELECT DISTINCT business_id, unnest(tags) AS tag FROM r2) GROUP BY tag
