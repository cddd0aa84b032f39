-- uses: sightings
WITH pools AS (
    SELECT node_id, snapshot_timestamp, list(DISTINCT tx_hash) AS hashes FROM sightings GROUP BY ALL
), paired AS (
    SELECT *, lag(snapshot_timestamp) OVER w AS earlier, lag(hashes) OVER w AS earlier_hashes
    FROM pools
    WINDOW w AS (PARTITION BY node_id ORDER BY snapshot_timestamp)
), compared AS (
    SELECT *, snapshot_timestamp <= earlier + INTERVAL 60 SECOND AS is_recent,
           CASE WHEN is_recent THEN len(list_intersect(hashes, earlier_hashes)) END AS stayed
    FROM paired
)
SELECT node_id, snapshot_timestamp, len(hashes) AS pool_txs, CASE WHEN is_recent THEN earlier END AS previous_timestamp,
       len(hashes) - stayed AS entered, stayed, len(earlier_hashes) - stayed AS departed
FROM compared
