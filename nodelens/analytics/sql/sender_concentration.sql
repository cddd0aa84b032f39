-- uses: sightings
WITH sizes AS (
    SELECT node_id, snapshot_timestamp, from_address, count(DISTINCT tx_hash) AS n
    FROM sightings
    WHERE from_address IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY node_id, snapshot_timestamp) AS part FROM sizes
)
SELECT node_id, snapshot_timestamp, count(*) AS senders, sum(n)::BIGINT AS pool_txs,
       first(from_address ORDER BY n DESC, from_address) AS top_sender, max(part) AS top_share,
       sum(part * part) AS concentration
FROM shares
GROUP BY node_id, snapshot_timestamp
