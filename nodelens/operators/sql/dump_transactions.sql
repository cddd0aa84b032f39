-- The transaction objects in the dumps, shaped like shredded rows.
-- uses: dump_senders
WITH entries AS (SELECT * EXCLUDE (sender), unnest(sender -> '$.*') AS tx FROM dump_senders)
SELECT node_id, file_path AS original_source_file, line_no, snapshot_timestamp, pool_status, tx,
       tx ->> 'hash' AS tx_hash, tx ->> 'from' AS from_address, tx ->> 'to' AS to_address,
       tx ->> 'gas' AS gas, tx ->> 'gasPrice' AS gas_price, tx ->> 'maxFeePerGas' AS max_fee_per_gas,
       tx ->> 'maxPriorityFeePerGas' AS max_priority_fee_per_gas, tx ->> 'input' AS input_data,
       tx ->> 'nonce' AS nonce, tx ->> 'value' AS value_hex, tx ->> 'type' AS type_hex, tx ->> 'chainId' AS chain_id,
       CASE WHEN json_type(tx, '$.accessList') = 'ARRAY' THEN tx -> '$.accessList[*]' END AS access_list,
       CASE WHEN json_type(tx, '$.authorizationList') = 'ARRAY' THEN [
           {chain_id: a ->> 'chainId', address: a ->> 'address', nonce: a ->> 'nonce'}
           FOR a IN json_extract(tx, '$.authorizationList[*]')
       ] END AS authorization_list
FROM entries
WHERE json_type(tx) = 'OBJECT'
