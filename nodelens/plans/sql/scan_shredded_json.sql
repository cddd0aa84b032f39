-- uses: dump_transactions
SELECT node_id, snapshot_timestamp, pool_status, tx_hash, from_address, to_address, gas, max_fee_per_gas, value_hex,
       type_hex, chain_id, len(access_list)::INT AS access_list_size,
       len(authorization_list)::INT AS authorization_list_size, authorization_list[1].address AS first_delegate
FROM dump_transactions
