-- Wait, service and lead times per level.
WITH e AS (SELECT DISTINCT * FROM ticket_log),
r AS (
  SELECT ticket_id,
         coalesce(arg_min(level, event_ts) FILTER (WHERE state = 'started'), arg_min(level, event_ts) FILTER (WHERE state = 'arrived')) AS level,
         arg_min(technician, event_ts) FILTER (WHERE state = 'started') AS technician,
         min(event_ts) FILTER (WHERE state = 'arrived') AS arrived,
         min(event_ts) FILTER (WHERE state = 'started') AS started,
         min(event_ts) FILTER (WHERE state = 'finished') AS finished
  FROM e GROUP BY ticket_id
),
m AS (SELECT *, epoch_us(started - arrived) / 60e6 AS wait_min, epoch_us(finished - started) / 60e6 AS service_min,
             epoch_us(finished - arrived) / 60e6 AS lead_min FROM r)
SELECT level, count(*) AS n_tickets, count(finished) AS n_finished, avg(wait_min) AS mean_wait, max(wait_min) AS max_wait,
       avg(service_min) AS mean_service, max(service_min) AS max_service,
       avg(lead_min) FILTER (WHERE finished IS NOT NULL) AS mean_lead,
       median(lead_min) FILTER (WHERE finished IS NOT NULL) AS median_lead,
       max(lead_min) FILTER (WHERE finished IS NOT NULL) AS max_lead
FROM m GROUP BY level
