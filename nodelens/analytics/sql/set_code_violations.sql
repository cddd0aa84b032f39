-- uses: sightings, typed_authorizations
WITH shown AS (
    SELECT node_id, tx_hash, snapshot_timestamp, unnest([
        CASE WHEN authorization_count = 0 THEN 'empty_list' END,
        CASE WHEN to_address IS NULL THEN 'no_recipient' END,
        CASE WHEN max_priority_fee_per_gas > max_fee_per_gas THEN 'tip_above_cap' END
    ]) AS violation
    FROM sightings
    WHERE is_eip7702
    UNION ALL
    SELECT node_id, tx_hash, snapshot_timestamp, unnest([
        CASE WHEN auth_chain_id <> 0 AND auth_chain_id <> chain_id THEN 'wrong_chain' END,
        CASE WHEN element.chain_id || element.address || element.nonce || element.y_parity || element.r || element.s IS NULL
             THEN 'incomplete_authorization' END
    ])
    FROM typed_authorizations
    WHERE is_sighting
)
SELECT tx_hash, violation, min(snapshot_timestamp) AS first_seen, count(DISTINCT node_id) AS nodes
FROM shown
WHERE violation IS NOT NULL
GROUP BY ALL
