-- uses: trace_metrics_summary
SELECT 'by_time' AS lookup, node_id, "timestamp", metric_name, total_count
FROM trace_metrics_summary
WHERE "timestamp" >= '2025-12-22 00:00' AND "timestamp" < '2025-12-23 00:00'
UNION ALL
SELECT 'by_metric', node_id, "timestamp", metric_name, total_count
FROM trace_metrics_summary
WHERE metric_name = 'invalidation_tx_limit_reached'
