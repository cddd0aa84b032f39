WITH elements AS (
    SELECT unnest(authorization_list) AS element FROM shredded_txs WHERE regexp_full_match(type_hex, '0x0*4')
), texts AS (
    SELECT unnest(['gas', 'gas_price', 'max_fee_per_gas', 'max_priority_fee_per_gas', 'nonce', 'type_hex']) AS field_name,
           unnest([gas, gas_price, max_fee_per_gas, max_priority_fee_per_gas, nonce, type_hex]) AS text
    FROM shredded_txs
    UNION ALL SELECT 'auth_chain_id', element.chain_id FROM elements
    UNION ALL SELECT 'auth_nonce', element.nonce FROM elements
), judged AS (
    SELECT field_name, CASE WHEN field_name = 'type_hex' THEN try_cast(text AS INT) ELSE try_cast(text AS BIGINT) END AS number,
           CASE WHEN text IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(text, '0x[0-9a-fA-F]+') THEN 'malformed'
                WHEN number IS NULL THEN 'overflow'
                ELSE 'decoded' END AS verdict
    FROM texts
)
SELECT field_name, verdict, count(*) AS value_count,
       min(number) FILTER (verdict = 'decoded') AS min_value, max(number) FILTER (verdict = 'decoded') AS max_value
FROM judged
GROUP BY ALL
