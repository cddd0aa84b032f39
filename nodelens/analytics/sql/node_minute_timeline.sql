-- uses: convert_snapshots, stamped_lines, memory_series
WITH p AS (
    SELECT node_id, date_trunc('minute', snapshot_timestamp) AS minute_start, count(*) AS n,
           avg(pending_count) AS mean_pending, avg(queued_count) AS mean_queued, avg(type4_tx_count) AS mean_type4
    FROM convert_snapshots
    WHERE pending_count > 0 OR queued_count > 0
    GROUP BY ALL
), e AS (
    SELECT node_id, date_trunc('minute', event_time) AS minute_start, count(*) AS n
    FROM stamped_lines
    WHERE kind IS NOT NULL
    GROUP BY ALL
), m AS (
    SELECT node_id, date_trunc('minute', sampled_at) AS minute_start, count(*) AS n, avg(alloc_bytes) AS mean_alloc_bytes
    FROM memory_series
    GROUP BY ALL
)
SELECT node_id, minute_start, coalesce(p.n, 0) AS snapshots, mean_pending, mean_queued, mean_type4,
       coalesce(e.n, 0) AS pool_events, coalesce(m.n, 0) AS samples, mean_alloc_bytes
FROM p FULL JOIN e USING (node_id, minute_start) FULL JOIN m USING (node_id, minute_start)
WHERE minute_start IS NOT NULL
