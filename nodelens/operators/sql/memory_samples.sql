-- A node's first valid record per stamp.
-- uses: memory_records
SELECT * FROM memory_records
WHERE defect IS NULL
QUALIFY row_number() OVER (PARTITION BY node_id, "timestamp" ORDER BY source_file, record_no) = 1
