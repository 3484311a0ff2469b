-- Share of logged events in each state, per level and over all levels.
WITH e AS (SELECT DISTINCT * FROM ticket_log),
c AS (SELECT level, state, count(*) AS n FROM e GROUP BY GROUPING SETS ((level, state), (state)))
SELECT level, state, n, n / sum(n) OVER (PARTITION BY level) AS share FROM c
