-- uses: dump_records
SELECT node_id, file_path, line_no,
       CASE WHEN NOT json_valid(text) THEN 'malformed'
            WHEN NOT is_record THEN 'not_object'
            WHEN json_type(doc, '$.error') <> 'NULL' THEN 'collector_error' END AS reason,
       length(text) AS line_chars, text[:200] AS line_start
FROM dump_records
WHERE text <> '' AND reason IS NOT NULL
