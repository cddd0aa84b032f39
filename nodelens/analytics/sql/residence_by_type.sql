-- uses: transaction_lifetimes
SELECT coalesce(tx_type, -1) AS tx_type, count(*) AS lifetimes, count(*) FILTER (queued_snapshots > 0) AS ever_queued,
       count(*) FILTER (observed_seconds > 60) AS over_a_minute, avg(observed_seconds) AS mean_seconds,
       quantile_disc(observed_seconds, 0.5) AS seconds_p50, quantile_disc(observed_seconds, 0.95) AS seconds_p95
FROM transaction_lifetimes
GROUP BY 1
