-- Design-weighted mean intake per special-diet status with linearised standard errors.
WITH d AS (SELECT * FROM diet_survey WHERE total_kcal IS NOT NULL AND weight_day1 > 0),
dom AS (SELECT special_diet, count(*) AS n, sum(weight_day1 * total_kcal) / sum(weight_day1) AS mean, sum(weight_day1) AS sw
        FROM d GROUP BY special_diet),
cl AS (SELECT DISTINCT sdmvstra, sdmvpsu FROM d),
tot AS (
  SELECT dom.special_diet, cl.sdmvstra, cl.sdmvpsu,
         coalesce((SELECT sum(x.weight_day1 * (x.total_kcal - dom.mean) / dom.sw) FROM d x
                   WHERE x.sdmvstra = cl.sdmvstra AND x.sdmvpsu = cl.sdmvpsu
                     AND x.special_diet IS NOT DISTINCT FROM dom.special_diet), 0) AS t
  FROM dom CROSS JOIN cl
),
dev AS (SELECT special_diet, sdmvstra, count(*) OVER w AS nh, t - avg(t) OVER w AS dv FROM tot
        WINDOW w AS (PARTITION BY special_diet, sdmvstra))
SELECT dom.special_diet, dom.n, dom.mean,
       sqrt((SELECT coalesce(sum(CASE WHEN nh > 1 THEN nh / (nh - 1) * dv * dv ELSE 0 END), 0) FROM dev
             WHERE dev.special_diet IS NOT DISTINCT FROM dom.special_diet)) AS se
FROM dom
