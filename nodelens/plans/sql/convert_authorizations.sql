-- uses: typed_authorizations
SELECT node_id, tx_hash, snapshot_timestamp, snapshot_date, auth_index, auth_chain_id,
       element.address AS auth_address_delegating_to, auth_nonce
FROM typed_authorizations
