-- uses: pool_events
SELECT node_id, "timestamp", metric_category, metric_name, count(*) AS total_count
FROM pool_events
GROUP BY ALL
