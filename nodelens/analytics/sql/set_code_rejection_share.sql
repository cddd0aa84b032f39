-- uses: pool_events
WITH counts AS (
    SELECT date_trunc('hour', event_time) AS hour_start, metric_name,
           coalesce(regexp_matches(needle, '7702|set code|delegated|authority'), false) AS set_code, count(*) AS n
    FROM pool_events
    WHERE kind = 'invalid' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, sum(n)::BIGINT AS invalid_events, sum(n * set_code::INT)::BIGINT AS set_code_events,
       set_code_events / invalid_events AS set_code_share,
       first(metric_name ORDER BY n DESC, metric_name) FILTER (set_code) AS top_set_code_metric
FROM counts
GROUP BY hour_start
