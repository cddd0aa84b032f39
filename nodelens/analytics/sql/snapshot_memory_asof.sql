-- uses: typed_summaries, memory_series
WITH polls AS (
    SELECT node_id, snapshot_timestamp, max(pending_count) AS pending_count
    FROM typed_summaries
    WHERE snapshot_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, sampled_at, alloc_bytes, sys_bytes
FROM polls p LEFT JOIN memory_series m
  ON m.node_id = p.node_id AND sampled_at BETWEEN snapshot_timestamp - INTERVAL 60 SECOND AND snapshot_timestamp
QUALIFY row_number() OVER (PARTITION BY p.node_id, snapshot_timestamp ORDER BY sampled_at DESC) = 1
