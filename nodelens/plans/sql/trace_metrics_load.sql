-- uses: pool_events
SELECT node_id, "timestamp", metric_category, metric_name, count(*) AS "count", source_file
FROM pool_events
GROUP BY ALL
