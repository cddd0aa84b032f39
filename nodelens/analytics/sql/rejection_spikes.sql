-- uses: pool_events
WITH counts AS (
    SELECT node_id, metric_name, date_trunc('minute', event_time) AS minute_start, count(*) AS event_count
    FROM pool_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, count(DISTINCT b.minute_start)::INT AS baseline_minutes,
       sum(CASE WHEN b.metric_name = c.metric_name THEN b.event_count ELSE 0 END)::BIGINT AS baseline_events
FROM counts c JOIN counts b
  ON b.node_id = c.node_id AND b.minute_start < c.minute_start AND b.minute_start >= c.minute_start - INTERVAL 10 MINUTE
GROUP BY c.node_id, c.metric_name, c.minute_start, c.event_count
HAVING c.event_count >= 10 AND baseline_minutes >= 3 AND c.event_count * baseline_minutes >= 3 * baseline_events
