WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body_text) THEN body_text::JSON END AS doc FROM memstats_responses
), picked AS (
    SELECT *, [CASE WHEN json_type(m) IN ('BIGINT', 'UBIGINT') THEN try_cast(m::VARCHAR AS BIGINT) END
               FOR m IN json_extract(doc, ['$.result.Alloc', '$.result.HeapAlloc', '$.result.Sys', '$.result.NumGC'])] AS figures
    FROM parsed
)
SELECT node_id, strftime(captured_at::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS stamp,
       coalesce(json_type(doc) = 'OBJECT', false) AS has_json,
       figures[1] AS alloc_bytes, figures[2] AS heap_alloc_bytes, figures[3] AS sys_bytes, figures[4] AS num_gc
FROM picked
