-- One sample per node and instant.
-- uses: memory_samples
SELECT * FROM memory_samples
WHERE sampled_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY node_id, sampled_at ORDER BY "timestamp") = 1
