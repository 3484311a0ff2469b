-- Mean intake with a normal 95% interval per gender and recall day.
SELECT gender, day_of_week, count(*) AS n, avg(total_kcal) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(total_kcal) END AS sd,
       CASE WHEN count(*) > 1 THEN avg(total_kcal) - 1.96 * stddev_samp(total_kcal) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(total_kcal) + 1.96 * stddev_samp(total_kcal) / sqrt(count(*)) END AS ci_high
FROM diet_survey WHERE total_kcal IS NOT NULL GROUP BY gender, day_of_week
