-- Counts and row-normalised probabilities of consecutive states within a ticket.
WITH e AS (SELECT DISTINCT * FROM ticket_log),
o AS (SELECT ticket_id, state,
             lead(state) OVER (PARTITION BY ticket_id ORDER BY event_ts,
               CASE state WHEN 'arrived' THEN 1 WHEN 'started' THEN 2 WHEN 'finished' THEN 3 END) AS nxt
      FROM e),
c AS (SELECT state AS from_state, nxt AS to_state, count(*) AS n FROM o WHERE nxt IS NOT NULL GROUP BY ALL)
SELECT from_state, to_state, n, n / sum(n) OVER (PARTITION BY from_state) AS p FROM c
