-- TF-IDF of lower-cased restaurant tags, L2-normalised per restaurant.
WITH b AS (
  SELECT business_id, name,
         list_filter(list_transform(string_split(categories, ','), lambda s: trim(s, E' \t\n\r')), lambda s: s <> '') AS items
  FROM businesses
),
rest AS (
  SELECT business_id, name, list_filter(items, lambda s: s NOT IN ('Restaurants', 'Food')) AS tags FROM b
  WHERE list_contains(items, 'Restaurants') OR list_contains(items, 'Food')
),
r2 AS (SELECT * FROM rest WHERE len(tags) > 0),
t AS (SELECT business_id, lower(unnest(tags)) AS term FROM r2),
tf AS (SELECT business_id, term, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT business_id, term, tf * (ln((1 + (SELECT count(DISTINCT business_id) FROM t)) / (1 + df)) + 1) AS w FROM tf JOIN df USING (term))
SELECT business_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY business_id)) AS weight FROM w
