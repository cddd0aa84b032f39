-- The decoded rows with a hash and an instant, their addresses in lower case.
-- uses: typed_transactions
SELECT * REPLACE (lower(from_address) AS from_address, lower(to_address) AS to_address)
FROM typed_transactions
WHERE tx_hash IS NOT NULL AND snapshot_timestamp IS NOT NULL
