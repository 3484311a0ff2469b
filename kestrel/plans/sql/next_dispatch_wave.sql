-- First 08:00 or 17:00 wave strictly after each arrival, and the wait in minutes.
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
             epoch_us(finished - arrived) / 60e6 AS lead_min FROM r),
w AS (SELECT ticket_id, arrived,
             CASE WHEN arrived < CAST(arrived AS DATE) + INTERVAL 8 HOUR THEN CAST(arrived AS DATE) + INTERVAL 8 HOUR
                  WHEN arrived < CAST(arrived AS DATE) + INTERVAL 17 HOUR THEN CAST(arrived AS DATE) + INTERVAL 17 HOUR
                  ELSE CAST(arrived AS DATE) + INTERVAL 1 DAY + INTERVAL 8 HOUR END AS wave
      FROM r WHERE arrived IS NOT NULL)
SELECT ticket_id, arrived, wave, epoch_us(wave - arrived) / 60e6 AS wait_min FROM w
