-- One row per hash, each attribute at its least value.
-- uses: sightings
SELECT tx_hash, min(snapshot_timestamp) AS first_seen, min(tx_type) AS tx_type, min(from_address) AS from_address,
       min(nonce) AS nonce, min(gas_limit) AS gas, coalesce(min(max_fee_per_gas), min(gas_price)) AS fee_cap,
       min(max_priority_fee_per_gas) AS tip, min(input_data_size_bytes) AS calldata
FROM sightings
GROUP BY tx_hash
