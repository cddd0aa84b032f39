-- uses: typed_summaries, typed_transactions
WITH s AS (
    SELECT node_id, snapshot_timestamp, count(*) AS n, max(pending_count) AS reported_pending, max(queued_count) AS reported_queued
    FROM typed_summaries GROUP BY ALL
), t AS (
    SELECT node_id, snapshot_timestamp, count(*) AS n, count(DISTINCT tx_hash) FILTER (pool_status = 'pending') AS pending,
           count(DISTINCT tx_hash) FILTER (pool_status = 'queued') AS queued
    FROM typed_transactions GROUP BY ALL
)
SELECT node_id, snapshot_timestamp, coalesce(s.n, 0) AS summary_rows, coalesce(t.n, 0) AS transaction_rows,
       reported_pending, reported_queued, coalesce(pending, 0) AS shredded_pending, coalesce(queued, 0) AS shredded_queued,
       CASE WHEN summary_rows = 0 THEN 'no_summary'
            WHEN reported_pending = shredded_pending AND reported_queued = shredded_queued THEN 'match'
            WHEN transaction_rows = 0 THEN 'no_transactions'
            ELSE 'differs' END AS verdict
FROM s FULL JOIN t USING (node_id, snapshot_timestamp)
WHERE snapshot_timestamp IS NOT NULL
