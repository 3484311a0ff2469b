-- Three unseen businesses per reviewer by similarity-weighted ratings.
WITH r AS (SELECT user_id, business_id, avg(stars) AS r FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY ALL),
n AS (SELECT business_id, sqrt(sum(r * r)) AS nrm FROM r GROUP BY business_id),
d AS (SELECT a.business_id AS b1, b.business_id AS b2, sum(a.r * b.r) AS dot
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
s AS (SELECT b1, b2, dot / (n1.nrm * n2.nrm) AS sim FROM d JOIN n n1 ON n1.business_id = b1 JOIN n n2 ON n2.business_id = b2),
sc AS (SELECT r.user_id, s.b2 AS business_id, sum(s.sim * r.r) AS num FROM r JOIN s ON s.b1 = r.business_id GROUP BY ALL),
tot AS (SELECT user_id, sum(r) AS t FROM r GROUP BY user_id),
c AS (SELECT sc.user_id, sc.business_id, num / t AS score FROM sc JOIN tot USING (user_id)
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = sc.user_id AND r.business_id = sc.business_id) AND num / t > 0)
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id) AS rank FROM c) WHERE rank <= 3
