-- Least squares of intake on age per gender and over all rows.
SELECT gender, count(*) AS n, regr_slope(total_kcal, age) AS slope, regr_intercept(total_kcal, age) AS intercept,
       regr_r2(total_kcal, age) AS r2
FROM diet_survey WHERE total_kcal IS NOT NULL AND age IS NOT NULL
GROUP BY GROUPING SETS ((gender), ())
