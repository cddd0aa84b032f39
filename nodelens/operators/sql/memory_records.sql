-- Every record of the memory logs with its figures, or with its defect.
WITH cut AS (
    SELECT node_id, file_name AS source_file,
           regexp_extract_all(file_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d') AS stamps,
           regexp_split_to_array(file_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')[2:] AS bodies
    FROM memstats_files
    WHERE starts_with(file_name, 'memstats')
), records AS (
    SELECT node_id, source_file, generate_subscripts(stamps, 1)::INT AS record_no, unnest(stamps) AS "timestamp",
           trim(unnest(bodies), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS body
    FROM cut
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           [doc -> '$.Alloc', doc -> '$.Sys', doc -> '$.NumGC'] AS members
    FROM records
), converted AS (
    SELECT *, [CASE json_type(m)
                   WHEN 'BOOLEAN' THEN (m::VARCHAR = 'true')::BIGINT
                   WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(m AS DOUBLE)) AS BIGINT)
                   ELSE try_cast(regexp_extract(m ->> '$', '^[+-]?\d+$') AS BIGINT)
               END FOR m IN members] AS figures
    FROM parsed
)
SELECT node_id, source_file, record_no, "timestamp",
       CASE WHEN "timestamp"[12:13] < '24' THEN try_cast("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS sampled_at,
       figures[1] AS alloc_bytes, figures[2] AS sys_bytes, figures[3] AS num_gc,
       CASE WHEN body = '' THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN len([m FOR m IN members IF json_type(m) <> 'NULL']) < 3 THEN 'incomplete'
            WHEN list_count(figures) < 3 THEN 'not_numeric'
       END AS defect
FROM converted
