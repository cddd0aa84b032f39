-- uses: memory_gc_rates
WITH numbered AS (
    SELECT *, (1 + sum(restarted::INT) OVER (PARTITION BY node_id ORDER BY sampled_at))::INT AS run_no
    FROM memory_series JOIN memory_gc_rates USING (node_id, sampled_at)
), timed AS (
    SELECT *, date_diff('second', min(sampled_at) OVER (PARTITION BY node_id, run_no), sampled_at)::HUGEINT AS x
    FROM numbered
)
SELECT node_id, run_no, min(sampled_at) AS first_sample, max(sampled_at) AS last_sample, count(*) AS samples,
       max(sys_bytes) AS peak_sys_bytes,
       3600 * (count(*) * sum(x * alloc_bytes) - sum(x) * sum(alloc_bytes))
           / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) AS alloc_bytes_per_hour
FROM timed
GROUP BY node_id, run_no
