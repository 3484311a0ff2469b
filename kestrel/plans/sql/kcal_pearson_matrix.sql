-- Pearson correlation of every ordered pair of intake, age and survey weight on complete pairs.
WITH v AS (SELECT unnest(['total_kcal', 'age', 'weight_day1']) AS name),
long AS (SELECT seqn, 'total_kcal' AS name, total_kcal AS x FROM diet_survey
         UNION ALL SELECT seqn, 'age', CAST(age AS DOUBLE) FROM diet_survey
         UNION ALL SELECT seqn, 'weight_day1', weight_day1 FROM diet_survey),
p AS (SELECT a.name AS x, b.name AS y, a.x AS xv, b.x AS yv FROM long a JOIN long b USING (seqn)
      WHERE a.x IS NOT NULL AND b.x IS NOT NULL)
SELECT vx.name AS x, vy.name AS y, count(p.xv) AS n,
       CASE WHEN var_pop(p.xv) > 0 AND var_pop(p.yv) > 0 THEN corr(p.xv, p.yv) END AS r
FROM v vx CROSS JOIN v vy LEFT JOIN p ON p.x = vx.name AND p.y = vy.name
GROUP BY vx.name, vy.name
