-- uses: sightings
WITH offers AS (
    SELECT node_id, snapshot_timestamp, tx_hash, min(max_priority_fee_per_gas) AS tip, bool_or(is_eip7702) AS set_code
    FROM sightings
    WHERE pool_status = 'pending' AND max_priority_fee_per_gas IS NOT NULL
    GROUP BY ALL
)
SELECT node_id, snapshot_timestamp, tx_hash, tip, count(*) OVER pool AS bids,
       rank() OVER (pool ORDER BY tip DESC) AS tip_rank,
       (rank() OVER (pool ORDER BY tip) - 1) / nullif(count(*) OVER pool - 1, 0) AS outbid_share
FROM offers
WINDOW pool AS (PARTITION BY node_id, snapshot_timestamp)
QUALIFY set_code
