-- uses: typed_transactions
WITH nonces AS (
    SELECT DISTINCT node_id, snapshot_timestamp, lower(from_address) AS from_address, nonce
    FROM typed_transactions
    WHERE snapshot_timestamp IS NOT NULL AND from_address IS NOT NULL AND nonce IS NOT NULL
), neighbours AS (
    SELECT *, lead(nonce) OVER downward AS below, row_number() OVER downward AS blocked_nonces
    FROM nonces
    WINDOW downward AS (PARTITION BY node_id, snapshot_timestamp, from_address ORDER BY nonce DESC)
)
SELECT node_id, snapshot_timestamp, from_address, below + 1 AS gap_start, nonce - 1 AS gap_end, blocked_nonces
FROM neighbours
WHERE nonce - below > 1
