-- One service record per ticket from the raw event log.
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
SELECT ticket_id, level, channel, technician, arrived, started, finished,
       epoch_us(started - arrived) / 60e6 AS wait_min, epoch_us(finished - started) / 60e6 AS service_min,
       epoch_us(finished - arrived) / 60e6 AS lead_min
FROM r
