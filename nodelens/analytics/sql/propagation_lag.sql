-- uses: transaction_lifetimes
WITH fleet AS (
    SELECT tx_hash, min(snapshot_timestamp) AS earliest, coalesce(bool_or(is_eip7702), false) AS is_set_code
    FROM sightings
    GROUP BY tx_hash
    HAVING count(DISTINCT node_id) > 1
), lags AS (
    SELECT node_id, is_set_code, (epoch_us(first_seen) - epoch_us(earliest)) / 1e6 AS lag_seconds
    FROM transaction_lifetimes JOIN fleet USING (tx_hash)
)
SELECT node_id, is_set_code, count(*) AS shared_txs, count(*) FILTER (lag_seconds = 0) AS seen_first,
       quantile_disc(lag_seconds, 0.5) AS lag_seconds_p50, quantile_disc(lag_seconds, 0.95) AS lag_seconds_p95
FROM lags
GROUP BY node_id, is_set_code
