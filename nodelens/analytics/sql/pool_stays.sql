-- uses: sightings
WITH present AS (
    SELECT DISTINCT node_id, tx_hash, snapshot_timestamp,
           dense_rank() OVER (PARTITION BY node_id ORDER BY snapshot_timestamp) AS snapshot_no,
           dense_rank() OVER (PARTITION BY node_id, tx_hash ORDER BY snapshot_timestamp) AS sighting_no
    FROM sightings
), runs AS (
    SELECT node_id, tx_hash, min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen,
           count(*) AS snapshots, max(snapshot_no) + 1 AS next_no
    FROM present
    GROUP BY node_id, tx_hash, snapshot_no - sighting_no
)
SELECT node_id, tx_hash, (row_number() OVER (PARTITION BY node_id, tx_hash ORDER BY first_seen))::INT AS stay_no,
       first_seen, last_seen, snapshots, gone_at
FROM runs
LEFT JOIN (SELECT DISTINCT node_id, snapshot_no AS next_no, snapshot_timestamp AS gone_at FROM present) USING (node_id, next_no)
