-- uses: dump_records
WITH measured AS (
    SELECT node_id, file_path, line_no, unnest([1, 8192]) AS divisor, length(text) AS line_chars,
           CASE WHEN payload_type = 'VARCHAR' THEN length(payload_text) END AS payload_chars
    FROM dump_records
    WHERE text <> ''
)
SELECT node_id, file_path, line_no, divisor, line_chars, line_chars > 50 * 1048576 // divisor AS large_line,
       payload_chars, coalesce(payload_chars > 200 * 1048576 // divisor, false) AS payload_skipped
FROM measured
