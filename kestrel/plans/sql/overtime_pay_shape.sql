-- Centre, spread and shape of overtime pay per agency, from ranks.
WITH p AS (SELECT agency_name, try_cast(nullif(trim(replace(replace(total_ot_paid, '$', ''), ',', ''), E' \t\n\r'), '') AS DOUBLE) AS x FROM payroll),
r AS (SELECT agency_name, x, row_number() OVER (PARTITION BY agency_name ORDER BY x) AS i, count(*) OVER (PARTITION BY agency_name) AS n,
             avg(x) OVER (PARTITION BY agency_name) AS m, median(x) OVER (PARTITION BY agency_name) AS med FROM p WHERE x > 0),
s AS (SELECT agency_name, stddev_samp(x) AS sd, min(x) < max(x) AS varies FROM p WHERE x > 0 GROUP BY 1)
SELECT agency_name, count(*) AS n, avg(x) AS mean, any_value(sd) AS sd, any_value(med) AS median,
       avg(x) FILTER (WHERE i > n // 10 AND i <= n - n // 10) AS trimmed_mean, 1.4826 * median(abs(x - med)) AS mad,
       CASE WHEN any_value(varies) THEN sum((x - m) ** 3) / (count(*) * any_value(sd) ** 3) END AS skew,
       CASE WHEN any_value(varies) THEN sum((x - m) ** 4) / (count(*) * any_value(sd) ** 4) - 3 END AS kurtosis,
       any_value(sd) / sqrt(count(*)) AS se
FROM r JOIN s USING (agency_name) GROUP BY 1
