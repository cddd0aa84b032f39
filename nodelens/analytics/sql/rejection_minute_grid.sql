-- uses: stamped_lines
WITH timed AS (
    SELECT node_id, kind, date_trunc('minute', event_time) AS at_minute
    FROM stamped_lines
    WHERE kind IS NOT NULL AND event_time IS NOT NULL
), grid AS (
    SELECT node_id, hour_start + to_minutes(unnest(range(60))) AS minute_start
    FROM (SELECT DISTINCT node_id, date_trunc('hour', at_minute) AS hour_start FROM timed)
)
SELECT g.node_id, minute_start,
       count(*) FILTER (at_minute = minute_start AND kind = 'invalid') AS invalid_events,
       count(*) FILTER (at_minute = minute_start AND kind = 'underpriced') AS underpriced_events,
       count(*) FILTER (at_minute = minute_start AND kind = 'replaced') AS replaced_events,
       count(kind) AS events_5min
FROM grid g LEFT JOIN timed t ON t.node_id = g.node_id AND at_minute BETWEEN minute_start - INTERVAL 4 MINUTE AND minute_start
GROUP BY g.node_id, minute_start
