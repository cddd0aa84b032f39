-- uses: delegation_rows as shredded_txs, sightings
WITH elements AS (
    SELECT tx_hash, from_address, snapshot_timestamp,
           generate_subscripts(authorization_list, 1) AS place, unnest(authorization_list).address AS address
    FROM sightings
    WHERE is_eip7702
), authorizations AS (
    SELECT tx_hash, min(from_address) AS sender, min(snapshot_timestamp)::DATE AS first_date,
           CASE WHEN regexp_full_match(min(lower(address)), '0x0{40}') THEN 'clears'
                WHEN regexp_full_match(min(lower(address)), '0x[0-9a-f]{40}') THEN 'sets'
                ELSE 'unreadable' END AS kind
    FROM elements
    GROUP BY tx_hash, place
)
SELECT first_date, count(*) FILTER (kind = 'clears') AS clearing_auths, count(*) FILTER (kind = 'sets') AS setting_auths,
       count(*) FILTER (kind = 'unreadable') AS unreadable_auths,
       clearing_auths / nullif(clearing_auths + setting_auths, 0) AS clearing_share,
       count(DISTINCT tx_hash) FILTER (kind = 'clears') AS clearing_txs,
       count(DISTINCT sender) FILTER (kind = 'clears') AS clearing_senders
FROM authorizations
GROUP BY first_date
