-- uses: typed_authorizations, typed_summaries, trace_metrics_load, memory_samples
WITH t AS (SELECT node_id, snapshot_date::VARCHAR AS day_text, count(*) AS n FROM typed_transactions GROUP BY ALL),
     a AS (SELECT node_id, snapshot_date::VARCHAR AS day_text, count(*) AS n FROM typed_authorizations GROUP BY ALL),
     s AS (SELECT node_id, snapshot_timestamp::DATE::VARCHAR AS day_text, count(*) AS n FROM typed_summaries GROUP BY ALL),
     g AS (SELECT node_id, "timestamp"[:10] AS day_text, count(*) AS n, sum("count") AS events FROM trace_metrics_load GROUP BY ALL),
     m AS (SELECT node_id, "timestamp"[:10] AS day_text, count(*) AS n, max(alloc_bytes) AS peak FROM memory_samples GROUP BY ALL)
SELECT node_id, day_text, coalesce(t.n, 0) AS transaction_rows, coalesce(a.n, 0) AS authorization_rows,
       coalesce(s.n, 0) AS snapshot_rows, coalesce(g.n, 0) AS metric_rows, coalesce(g.events, 0)::BIGINT AS pool_events,
       coalesce(m.n, 0) AS memory_samples, m.peak AS peak_alloc_bytes
FROM t FULL JOIN a USING (node_id, day_text) FULL JOIN s USING (node_id, day_text)
       FULL JOIN g USING (node_id, day_text) FULL JOIN m USING (node_id, day_text)
WHERE day_text IS NOT NULL
