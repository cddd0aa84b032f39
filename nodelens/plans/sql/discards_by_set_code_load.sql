-- uses: convert_snapshots, trace_metrics_summary
WITH minutes AS (
    SELECT node_id, strftime(snapshot_timestamp, '%Y-%m-%d %H:%M') AS "timestamp", max(type4_tx_count) AS peak
    FROM convert_snapshots
    WHERE pending_count > 0 OR queued_count > 0
    GROUP BY ALL
), observed AS (
    SELECT *, CASE WHEN peak = 0 THEN 0 ELSE (2 ** floor(log2(peak + 0.5)))::BIGINT END AS load_band
    FROM minutes SEMI JOIN trace_metrics_summary USING (node_id, "timestamp")
), bands AS (
    SELECT load_band, count(*) AS band_minutes FROM observed GROUP BY ALL
), totals AS (
    SELECT load_band, metric_name, sum(total_count)::BIGINT AS n
    FROM observed JOIN trace_metrics_summary USING (node_id, "timestamp")
    GROUP BY ALL
)
SELECT load_band, metric_name, band_minutes, n AS events, n / band_minutes AS events_per_minute,
       n / band_minutes / (sum(n) OVER (PARTITION BY metric_name) / (SELECT count(*) FROM observed)) AS rate_ratio
FROM totals JOIN bands USING (load_band)
