-- uses: typed_summaries, typed_transactions
SELECT node_id, snapshot_timestamp, pending_count, queued_count,
       (SELECT count(*) FROM typed_transactions t
        WHERE t.is_eip7702 AND t.node_id = s.node_id AND t.snapshot_timestamp = s.snapshot_timestamp) AS type4_tx_count,
       original_source_file, snapshot_timestamp::DATE AS snapshot_date
FROM typed_summaries s
