-- uses: node_minute_timeline
WITH loads AS (
    SELECT node_id, minute_start, unnest(['mean_pending', 'mean_type4', 'pool_events']) AS driver,
           unnest([mean_pending, mean_type4, pool_events]) AS x
    FROM node_minute_timeline
), paired AS (
    SELECT l.*, t.mean_alloc_bytes AS y, x IS NOT NULL AND y IS NOT NULL AS is_pair
    FROM (SELECT *, unnest(range(6))::INT AS lag_minutes FROM loads) l
    LEFT JOIN node_minute_timeline t ON t.node_id = l.node_id AND t.minute_start = l.minute_start + to_minutes(lag_minutes)
)
SELECT node_id, driver, lag_minutes, count(*) FILTER (is_pair) AS pairs,
       CASE WHEN pairs >= 3 AND count(DISTINCT x) FILTER (is_pair) > 1 AND count(DISTINCT y) FILTER (is_pair) > 1
            THEN corr(x, y) END AS correlation
FROM paired
GROUP BY node_id, driver, lag_minutes
