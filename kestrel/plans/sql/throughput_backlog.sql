-- Arrivals, completions, daily rates and unfinished tickets per level and overall.
WITH e AS (SELECT DISTINCT * FROM ticket_log),
r AS (
  SELECT ticket_id,
         coalesce(arg_min(level, event_ts) FILTER (WHERE state = 'started'), arg_min(level, event_ts) FILTER (WHERE state = 'arrived')) AS level,
         arg_min(channel, event_ts) FILTER (WHERE state = 'arrived') AS channel,
         arg_min(technician, event_ts) FILTER (WHERE state = 'started') AS technician,
         min(event_ts) FILTER (WHERE state = 'arrived') AS arrived,
         min(event_ts) FILTER (WHERE state = 'started') AS started,
         min(event_ts) FILTER (WHERE state = 'finished') AS finished
  FROM e GROUP BY ticket_id
)
SELECT level, count(arrived) AS arrivals, count(finished) AS completions, count(arrived) / 91 AS arrivals_per_day,
       count(finished) / 91 AS completions_per_day,
       count(*) FILTER (WHERE arrived IS NOT NULL AND started IS NULL) AS waiting,
       count(*) FILTER (WHERE started IS NOT NULL AND finished IS NULL) AS in_service,
       count(*) FILTER (WHERE arrived IS NOT NULL AND started IS NULL) + count(*) FILTER (WHERE started IS NOT NULL AND finished IS NULL) AS backlog
FROM r GROUP BY GROUPING SETS ((level), ())
