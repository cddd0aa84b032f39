-- uses: dump_transactions, dump_files
SELECT t.node_id, folder_date, original_source_file, snapshot_timestamp, pool_status, tx_hash, from_address,
       nonce AS nonce_hex, type_hex,
       list_unique(json_keys(tx) || ['_snapshot_timestamp', '_original_source_file', '_pool_status'])::INT AS member_count
FROM dump_transactions t JOIN dump_files f ON f.node_id = t.node_id AND f.file_path = t.original_source_file
