-- Arrivals and completions per hour and level, exact repeated rows once.
WITH e AS (SELECT DISTINCT * FROM ticket_log WHERE state IN ('arrived', 'finished'))
SELECT date_trunc('hour', event_ts) AS hour, level, count(*) FILTER (WHERE state = 'arrived') AS arrivals,
       count(*) FILTER (WHERE state = 'finished') AS completions
FROM e GROUP BY 1, 2
