-- uses: typed_authorizations
SELECT snapshot_date,
       CASE WHEN auth_chain_id IS NULL THEN 'unreadable'
            WHEN auth_chain_id = 0 THEN 'any_chain'
            WHEN auth_chain_id = chain_id THEN 'own_chain'
            ELSE 'other_chain' END AS scope,
       count(DISTINCT (tx_hash, auth_index)) AS authorizations, count(DISTINCT tx_hash) AS txs,
       count(DISTINCT lower(element.address)) AS delegates
FROM typed_authorizations
WHERE is_sighting
GROUP BY ALL
