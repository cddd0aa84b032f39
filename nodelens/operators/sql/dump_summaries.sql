-- One summary per record in the dumps.
-- uses: dump_records
SELECT node_id, snapshot_timestamp, pending_count, queued_count, file_path AS original_source_file
FROM dump_records
WHERE is_record
