-- uses: dump_summaries, dump_files
SELECT s.node_id, folder_date, snapshot_timestamp, pending_count, queued_count, original_source_file
FROM dump_summaries s JOIN dump_files f ON f.node_id = s.node_id AND f.file_path = s.original_source_file
