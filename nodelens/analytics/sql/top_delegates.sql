-- uses: typed_authorizations
WITH delegates AS (
    SELECT lower(element.address) AS delegate, count(DISTINCT (tx_hash, auth_index)) AS authorizations,
           count(DISTINCT tx_hash) AS txs, count(DISTINCT lower(from_address)) AS senders,
           min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen
    FROM typed_authorizations
    WHERE is_sighting AND element.address IS NOT NULL
    GROUP BY 1
)
SELECT delegate, (row_number() OVER (ORDER BY authorizations DESC, delegate))::INT AS delegate_rank, * EXCLUDE (delegate)
FROM delegates
QUALIFY delegate_rank <= 100
