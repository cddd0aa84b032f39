-- uses: sightings
SELECT node_id, tx_hash, min(tx_type) AS tx_type, min(from_address) AS from_address,
       min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 1e6 AS observed_seconds,
       count(DISTINCT snapshot_timestamp) AS snapshots,
       count(DISTINCT snapshot_timestamp) FILTER (pool_status = 'pending') AS pending_snapshots,
       count(DISTINCT snapshot_timestamp) FILTER (pool_status = 'queued') AS queued_snapshots
FROM sightings
GROUP BY node_id, tx_hash
