-- Every dump line, stripped, with its summary and its payload where it has them.
WITH stripped AS (
    SELECT node_id, file_path, line_no, trim(line_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS text
    FROM pool_dump_lines
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM stripped
), members AS (
    SELECT *, json_type(doc, '$.snapshot') AS payload_type, doc ->> '$.snapshot' AS payload_text,
           [CASE json_type(c)
                WHEN 'BOOLEAN' THEN (c::VARCHAR = 'true')::BIGINT
                WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(c AS DOUBLE)) AS BIGINT)
                ELSE try_cast(regexp_extract(c ->> '$', '^[+-]?\d+$') AS BIGINT)
            END FOR c IN [doc -> '$.pending_count', doc -> '$.queued_count']] AS counts
    FROM parsed
)
SELECT node_id, file_path, line_no, text, doc, payload_type, payload_text,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_record,
       doc ->> '$.timestamp' AS snapshot_timestamp,
       coalesce(counts[1], 0) AS pending_count,
       coalesce(counts[2], 0) AS queued_count,
       CASE WHEN json_valid(payload_text) AND regexp_matches(payload_text, '^\s*\{')
                 AND (payload_type = 'OBJECT' OR length(payload_text) <= 200 * 1048576)
            THEN payload_text::JSON END AS payload
FROM members
