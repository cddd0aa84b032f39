-- Every shredded row, decoded.
WITH decoded AS (
    SELECT *,
           CASE WHEN regexp_full_match(snapshot_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(snapshot_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS instant,
           [CASE WHEN regexp_full_match(q, '0x[0-9a-fA-F]+') THEN try_cast(q AS BIGINT) END
            FOR q IN [type_hex, gas, gas_price, max_fee_per_gas, max_priority_fee_per_gas, nonce, chain_id]] AS numbers
    FROM shredded_txs
)
SELECT node_id, tx_hash, instant AS snapshot_timestamp, type_hex AS tx_type_hex,
       try_cast(numbers[1] AS INT) AS tx_type, from_address, to_address,
       numbers[2] AS gas_limit, numbers[3] AS gas_price, numbers[4] AS max_fee_per_gas,
       numbers[5] AS max_priority_fee_per_gas, value_hex, numbers[6] AS nonce,
       coalesce(length(input_data[3:]) // 2, 0)::INT AS input_data_size_bytes,
       tx_type = 4 AS is_eip7702,
       (CASE WHEN tx_type = 4 THEN coalesce(len(authorization_list), 0) ELSE 0 END)::INT AS authorization_count,
       instant::DATE AS snapshot_date, original_source_file, pool_status,
       numbers[7] AS chain_id, authorization_list
FROM decoded
