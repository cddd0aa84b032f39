-- uses: trace_metrics_summary
WITH totals AS (
    SELECT metric_category, metric_name, sum(total_count)::BIGINT AS total,
           (sum(sum(total_count)) OVER (PARTITION BY metric_category))::BIGINT AS category_total,
           first("timestamp" ORDER BY total_count DESC, "timestamp") AS peak_minute, max(total_count) AS peak_count
    FROM trace_metrics_summary
    GROUP BY metric_category, metric_name
)
SELECT metric_category, metric_name, total, category_total, total / category_total AS category_share, peak_minute, peak_count
FROM totals
