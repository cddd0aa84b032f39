-- Every list element of the set-code rows, beside its row.
-- uses: typed_transactions
WITH elements AS (
    SELECT *, unnest(authorization_list) AS element, (generate_subscripts(authorization_list, 1) - 1)::INT AS auth_index
    FROM typed_transactions
    WHERE is_eip7702
)
SELECT * EXCLUDE (authorization_list),
       CASE WHEN regexp_full_match(element.chain_id, '0x[0-9a-fA-F]+')
            THEN try_cast(element.chain_id AS BIGINT) END AS auth_chain_id,
       CASE WHEN regexp_full_match(element.nonce, '0x[0-9a-fA-F]+')
            THEN try_cast(element.nonce AS BIGINT) END AS auth_nonce,
       tx_hash IS NOT NULL AND snapshot_timestamp IS NOT NULL AS is_sighting
FROM elements
