-- uses: dump_transactions
WITH members AS (
    SELECT type_hex, unnest(json_keys(tx)) AS member_name, unnest(json_type(tx, '$.*')) AS member_type
    FROM dump_transactions
)
SELECT member_name,
       member_name IN ('blockHash', 'blockNumber', 'from', 'gas', 'gasPrice', 'maxFeePerGas', 'maxPriorityFeePerGas',
                       'hash', 'input', 'nonce', 'to', 'transactionIndex', 'value', 'type', 'accessList', 'chainId',
                       'v', 'r', 's', 'yParity', 'authorizationList') AS is_known,
       count(*) AS object_count, count(*) FILTER (member_type = 'NULL') AS null_count,
       count(*) FILTER (regexp_full_match(type_hex, '0x0*4')) AS set_code_count,
       count(*) / (SELECT count(*) FROM dump_transactions) AS coverage
FROM members
GROUP BY member_name
