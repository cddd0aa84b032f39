-- uses: sightings
WITH hashes AS (
    SELECT max(authorization_count) AS list_size, min(gas_limit) AS gas FROM sightings WHERE is_eip7702 GROUP BY tx_hash
)
SELECT list_size, count(*) AS txs, count(*) / (SELECT count(*) FROM hashes) AS share,
       sum(count(*)) OVER (ORDER BY list_size) / (SELECT count(*) FROM hashes) AS cumulative_share, avg(gas) AS mean_gas
FROM hashes
GROUP BY list_size
