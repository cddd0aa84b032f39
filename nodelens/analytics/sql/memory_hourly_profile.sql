-- uses: memory_series
SELECT node_id, date_trunc('hour', sampled_at) AS hour_start, count(*) AS samples, avg(alloc_bytes) AS mean_alloc_bytes,
       quantile_disc(alloc_bytes, 0.95) AS p95_alloc_bytes, max(alloc_bytes) AS peak_alloc_bytes,
       first(sampled_at ORDER BY alloc_bytes DESC, sampled_at) AS peak_at, arg_max(sys_bytes, sampled_at) AS last_sys_bytes
FROM memory_series
GROUP BY node_id, hour_start
