-- uses: typed_authorizations
SELECT lower(element.chain_id) AS chain_id, lower(element.address) AS delegate, lower(element.nonce) AS nonce,
       lower(element.y_parity) AS y_parity, lower(element.r) AS r, lower(element.s) AS s,
       count(DISTINCT tx_hash) AS txs, count(DISTINCT lower(from_address)) AS senders,
       min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen
FROM typed_authorizations
WHERE is_sighting
  AND element.chain_id || element.address || element.nonce || element.y_parity || element.r || element.s IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING txs > 1
