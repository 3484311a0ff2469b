-- Three unseen restaurants per reviewer by cosine between liked-tag profile and TF-IDF vectors.
WITH b AS (
  SELECT business_id,
         list_filter(list_transform(string_split(categories, ','), lambda s: trim(s, E' \t\n\r')), lambda s: s <> '') AS items
  FROM businesses
),
rest AS (SELECT business_id, list_filter(items, lambda s: s NOT IN ('Restaurants', 'Food')) AS tags FROM b
         WHERE (list_contains(items, 'Restaurants') OR list_contains(items, 'Food'))),
r2 AS (SELECT * FROM rest WHERE len(tags) > 0),
t AS (SELECT business_id, lower(unnest(tags)) AS term FROM r2),
tf AS (SELECT business_id, term, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w0 AS (SELECT business_id, term, tf * (ln((1 + (SELECT count(DISTINCT business_id) FROM t)) / (1 + df)) + 1) AS w FROM tf JOIN df USING (term)),
w AS (SELECT business_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY business_id)) AS weight FROM w0),
rv AS (SELECT DISTINCT ON (review_id) * FROM reviews),
liked AS (SELECT DISTINCT user_id, business_id FROM rv WHERE stars >= 4 AND business_id IN (SELECT business_id FROM w)),
nl AS (SELECT user_id, count(*) AS k FROM liked GROUP BY user_id),
prof AS (SELECT l.user_id, w.term, sum(w.weight) / any_value(nl.k) AS p FROM liked l JOIN w USING (business_id) JOIN nl USING (user_id) GROUP BY l.user_id, w.term),
pn AS (SELECT user_id, sqrt(sum(p * p)) AS pn FROM prof GROUP BY user_id),
d AS (SELECT prof.user_id, w.business_id, sum(p * weight) AS dot FROM prof JOIN w USING (term) GROUP BY ALL),
s AS (SELECT d.user_id, d.business_id, dot / pn AS score FROM d JOIN pn USING (user_id)
      WHERE NOT EXISTS (SELECT 1 FROM rv WHERE rv.user_id = d.user_id AND rv.business_id = d.business_id) AND dot / pn > 0)
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id) AS rank FROM s) WHERE rank <= 3
