-- uses: memory_records
SELECT node_id, source_file, record_no, "timestamp",
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN row_number() OVER (PARTITION BY node_id, "timestamp", defect ORDER BY source_file, record_no) = 1 THEN 'kept'
            ELSE 'duplicate' END AS verdict
FROM memory_records
