-- uses: sightings
WITH waiting AS (
    SELECT node_id, tx_hash, min(snapshot_timestamp) AS first_queued FROM sightings WHERE pool_status = 'queued' GROUP BY ALL
)
SELECT node_id, tx_hash, min(tx_type) AS tx_type, first_queued,
       min(snapshot_timestamp) FILTER (pool_status = 'pending' AND snapshot_timestamp > first_queued) AS promoted_at,
       (epoch_us(promoted_at) - epoch_us(first_queued)) / 1e6 AS wait_seconds,
       count(*) FILTER (pool_status = 'pending' AND snapshot_timestamp < first_queued) > 0 AS was_demoted
FROM sightings JOIN waiting USING (node_id, tx_hash)
GROUP BY node_id, tx_hash, first_queued
