-- The stamped lines of trace files, with their kind of pool event.
WITH matched AS (
    SELECT *, string_split(file_path, '/')[-1] AS source_file,
           coalesce(nullif(regexp_extract(file_path, '(\d{4})-\d\d-\d\d', 1), ''), '2025') AS year_text,
           regexp_extract(line_text, '(?s)\[(\d\d-\d\d)\|(\d\d:\d\d)(:\d\d\.\d{3})\](.*)', ['d', 'm', 's', 'rest']) AS part
    FROM trace_lines
)
SELECT node_id, file_path, line_no, line_text, source_file,
       year_text || '-' || part.d || ' ' || part.m AS "timestamp",
       CASE WHEN part.m < '24' THEN try_cast("timestamp" || part.s AS TIMESTAMP) END AS event_time,
       trim(part.rest, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS content,
       CASE WHEN contains(content, 'Discarding invalid transaction') THEN 'invalid'
            WHEN contains(content, 'Discarding freshly underpriced transaction') THEN 'underpriced'
            WHEN contains(content, 'Discarding future transaction replacing pending tx') THEN 'replaced'
       END AS kind
FROM matched
WHERE starts_with(source_file, 'geth') AND part.d <> ''
