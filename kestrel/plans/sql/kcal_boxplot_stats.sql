-- Quartiles, whiskers within 1.5 IQR and outlier counts of intake per special-diet status.
WITH d AS (SELECT * FROM diet_survey WHERE total_kcal IS NOT NULL),
q AS (SELECT special_diet, quantile_cont(total_kcal, 0.25) AS q1, quantile_cont(total_kcal, 0.5) AS median,
             quantile_cont(total_kcal, 0.75) AS q3 FROM d GROUP BY special_diet)
SELECT q.special_diet, q1, median, q3,
       min(total_kcal) FILTER (WHERE total_kcal >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(total_kcal) FILTER (WHERE total_kcal <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE total_kcal < q1 - 1.5 * (q3 - q1) OR total_kcal > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM d JOIN q ON d.special_diet IS NOT DISTINCT FROM q.special_diet
GROUP BY q.special_diet, q1, median, q3
