-- uses: distinct_transactions
SELECT tx_hash AS new_hash, lag(tx_hash) OVER slot AS old_hash, from_address, nonce,
       (row_number() OVER slot - 1)::INT AS replacement_no, first_seen AS replaced_at,
       lag(tx_type) OVER slot AS old_type, tx_type AS new_type, lag(fee_cap) OVER slot AS old_fee_cap,
       fee_cap AS new_fee_cap, fee_cap / nullif(lag(fee_cap) OVER slot, 0) AS fee_ratio
FROM distinct_transactions
WHERE from_address IS NOT NULL AND nonce IS NOT NULL
WINDOW slot AS (PARTITION BY from_address, nonce ORDER BY first_seen, tx_hash)
QUALIFY replacement_no > 0
