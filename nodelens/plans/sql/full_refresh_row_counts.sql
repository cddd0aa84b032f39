-- uses: dump_files, dump_summaries, dump_transactions as shredded_txs, typed_authorizations
-- uses: trace_metrics_load, trace_metrics_summary, memory_samples
SELECT 'dump_files' AS stage, count(*) AS item_count FROM dump_files
UNION ALL SELECT 'snapshots', count(*) FROM dump_summaries
UNION ALL SELECT 'transactions', count(*) FROM typed_transactions
UNION ALL SELECT 'type4_transactions', count(*) FROM typed_transactions WHERE is_eip7702
UNION ALL SELECT 'authorizations', count(*) FROM typed_authorizations
UNION ALL SELECT 'trace_files', count(DISTINCT (node_id, file_path)) FROM trace_lines
          WHERE starts_with(string_split(file_path, '/')[-1], 'geth')
UNION ALL SELECT 'geth_metrics', count(*) FROM trace_metrics_load
UNION ALL SELECT 'geth_metrics_summary', count(*) FROM trace_metrics_summary
UNION ALL SELECT 'memory_files', count(*) FROM memstats_files WHERE starts_with(file_name, 'memstats')
UNION ALL SELECT 'memstats', count(*) FROM memory_samples
