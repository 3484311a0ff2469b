-- Busy minutes of finished service per technician over the 131,040-minute horizon, plus all technicians.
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
t AS (SELECT technician, count(*) FILTER (WHERE finished IS NOT NULL) AS n_served,
             coalesce(sum(service_min) FILTER (WHERE finished IS NOT NULL), 0.0) AS busy_min
      FROM m WHERE started IS NOT NULL AND technician IS NOT NULL GROUP BY technician)
SELECT technician, n_served, busy_min, busy_min / 131040 AS utilization FROM t
UNION ALL
SELECT NULL, sum(n_served)::BIGINT, sum(busy_min), sum(busy_min) / (131040 * count(*)) FROM t
