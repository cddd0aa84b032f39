-- uses: typed_transactions
SELECT * EXCLUDE (chain_id, authorization_list) FROM typed_transactions
