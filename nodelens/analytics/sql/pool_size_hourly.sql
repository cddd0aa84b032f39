-- uses: convert_snapshots
WITH timed AS (
    SELECT *, coalesce(pending_count > 0 OR queued_count > 0, false) AS filled
    FROM convert_snapshots
    WHERE snapshot_timestamp IS NOT NULL
)
SELECT node_id, date_trunc('hour', snapshot_timestamp) AS hour_start, count(*) AS snapshots,
       count(*) FILTER (NOT filled) AS empty_snapshots, min(pending_count) FILTER (filled) AS min_pending,
       avg(pending_count) FILTER (filled) AS mean_pending, max(pending_count) FILTER (filled) AS max_pending,
       avg(queued_count) FILTER (filled) AS mean_queued, avg(type4_tx_count) FILTER (filled) AS mean_type4,
       max(type4_tx_count) FILTER (filled) AS max_type4
FROM timed
GROUP BY ALL
