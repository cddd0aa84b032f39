-- uses: distinct_transactions
SELECT coalesce(tx_type, -1) AS tx_type, count(*) AS txs, count(DISTINCT from_address) AS senders,
       quantile_disc(gas, 0.5) AS gas_p50, quantile_disc(fee_cap, 0.5) AS fee_cap_p50,
       quantile_disc(fee_cap, 0.95) AS fee_cap_p95, quantile_disc(tip, 0.5) AS tip_p50,
       quantile_disc(calldata, 0.5) AS calldata_p50, max(calldata) AS calldata_max
FROM distinct_transactions
GROUP BY 1
