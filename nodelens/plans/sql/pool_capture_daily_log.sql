WITH parsed AS (
    SELECT node_id, error_text, captured_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS instant,
           CASE WHEN json_valid(status_json) THEN status_json::JSON END AS status,
           CASE WHEN json_valid(content_json) THEN content_json::JSON END AS pool
    FROM pool_captures
), counted AS (
    SELECT *, [CASE json_type(c)
                   WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(c AS DOUBLE)) AS BIGINT)
                   ELSE try_cast(regexp_extract(c ->> '$', '^([+-]?\d+|0x[0-9a-fA-F]+)$') AS BIGINT)
               END FOR c IN [status -> '$.pending', status -> '$.queued']] AS counts
    FROM parsed
)
SELECT node_id, instant::DATE AS log_date,
       replace(strftime(instant, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS stamp,
       error_text IS NOT NULL OR list_count(counts) < 2 OR json_type(pool) IS DISTINCT FROM 'OBJECT' AS failed,
       CASE WHEN NOT failed THEN counts[1] END AS pending_count,
       CASE WHEN NOT failed THEN counts[2] END AS queued_count,
       CASE WHEN NOT failed AND json_type(pool, '$.pending') = 'OBJECT'
            THEN len(json_keys(pool, '$.pending'))::INT END AS pending_senders,
       CASE WHEN error_text IS NOT NULL THEN error_text
            WHEN list_count(counts) < 2 THEN 'unreadable pool status'
            WHEN failed THEN 'unreadable pool content' END AS logged_error
FROM counted
