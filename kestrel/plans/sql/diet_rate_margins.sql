-- Share on a special diet per gender, its 95% margin and the sample size for a 1% margin.
WITH s AS (SELECT gender, count(*) AS n, avg(CASE WHEN special_diet = 'Yes' THEN 1.0 ELSE 0.0 END) AS p
           FROM diet_survey WHERE special_diet IN ('Yes', 'No') GROUP BY gender)
SELECT gender, n, p, 1.96 * sqrt(p * (1 - p) / n) AS margin,
       CAST(greatest(ceil(1.96 * 1.96 * p * (1 - p) / 0.0001 - 1e-9), 1) AS BIGINT) AS n_for_1pct
FROM s
