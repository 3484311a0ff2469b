-- Counts and density of annual salaries in twenty equal-width bins, last bin closed.
WITH p AS (
  SELECT *, CASE WHEN trim(replace(replace(base_salary, '$', ''), ',', '')) = '' THEN NULL
                 ELSE TRY_CAST(trim(replace(replace(base_salary, '$', ''), ',', '')) AS DOUBLE) END AS salary0
  FROM payroll
), a AS (
  SELECT *, CASE WHEN salary0 > 1.0 THEN salary0 END AS salary FROM p
),
s AS (SELECT salary FROM a WHERE pay_basis = 'per Annum' AND salary IS NOT NULL),
r AS (SELECT min(salary) AS lo, max(salary) AS hi, count(*) AS n FROM s),
b AS (SELECT least(CAST(floor((salary - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) AS bin FROM s, r),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 20 AS lower, lo + g.bin * (hi - lo) / 20 AS upper,
       coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (n * (hi - lo) / 20) AS density
FROM g CROSS JOIN r LEFT JOIN c USING (bin)
