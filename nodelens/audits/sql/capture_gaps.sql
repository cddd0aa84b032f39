-- uses: typed_summaries, memory_series
WITH polls AS (
    SELECT node_id, 'pool' AS feed, snapshot_timestamp AS gap_end FROM typed_summaries
    WHERE snapshot_timestamp IS NOT NULL AND (pending_count > 0 OR queued_count > 0)
    UNION SELECT node_id, 'memory', sampled_at FROM memory_series
), pauses AS (
    SELECT node_id, feed, lag(gap_end) OVER (PARTITION BY node_id, feed ORDER BY gap_end) AS gap_start, gap_end FROM polls
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM pauses WHERE gap_seconds > 30
