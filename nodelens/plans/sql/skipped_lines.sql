-- The parser's error may have any wording, so this states only whether there is one.
-- uses: dump_records
WITH problems AS (
    SELECT *, CASE WHEN NOT json_valid(text) THEN 'malformed'
                   WHEN NOT is_record THEN 'not_object'
                   WHEN coalesce(payload_type, 'NULL') = 'NULL' THEN 'no_payload'
                   WHEN payload_type NOT IN ('OBJECT', 'VARCHAR') THEN 'wrong_type'
                   WHEN payload IS NOT NULL THEN NULL
                   WHEN length(payload_text) > 200 * 1048576 THEN 'payload_too_large'
                   WHEN NOT json_valid(payload_text) THEN 'payload_malformed'
                   ELSE 'payload_not_object' END AS problem
    FROM dump_records
    WHERE text <> ''
)
SELECT node_id, file_path, line_no, problem,
       CASE WHEN problem IN ('malformed', 'not_object', 'no_payload') THEN NULL
            WHEN payload_type = 'VARCHAR' THEN 'string'
            WHEN payload_type IN ('ARRAY', 'BOOLEAN') THEN lower(payload_type)
            ELSE 'number' END AS payload_type,
       (CASE WHEN problem LIKE 'payload%' THEN payload_text ELSE text END)[:200] AS excerpt,
       problem LIKE '%malformed' AS has_parser_error
FROM problems
WHERE problem IS NOT NULL
