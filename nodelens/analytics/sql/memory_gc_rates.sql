-- uses: memory_series
WITH steps AS (
    SELECT node_id, sampled_at, date_diff('second', lag(sampled_at) OVER w, sampled_at) AS elapsed_seconds,
           alloc_bytes - lag(alloc_bytes) OVER w AS alloc_change, num_gc - lag(num_gc) OVER w AS rise
    FROM memory_series
    WINDOW w AS (PARTITION BY node_id ORDER BY sampled_at)
)
SELECT * EXCLUDE (rise), coalesce(rise < 0, false) AS restarted, CASE WHEN rise >= 0 THEN rise END AS gc_cycles,
       60 * gc_cycles / elapsed_seconds AS gc_per_minute
FROM steps
