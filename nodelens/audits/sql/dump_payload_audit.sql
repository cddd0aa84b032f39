-- uses: dump_senders
WITH senders AS (
    SELECT *, json_extract(sender, '$.*') AS entries, len([e FOR e IN entries IF json_type(e) = 'OBJECT']) AS objects
    FROM dump_senders
), yields AS (
    SELECT node_id, file_path, line_no,
           sum(objects) FILTER (pool_status = 'pending') AS pending, sum(objects) FILTER (pool_status = 'queued') AS queued,
           sum(CASE WHEN json_type(sender) = 'OBJECT' THEN len(entries) - objects ELSE 1 END) AS skipped
    FROM senders
    GROUP BY ALL
)
SELECT node_id, file_path, line_no,
       CASE WHEN payload_type = 'OBJECT' THEN 'object'
            WHEN payload IS NOT NULL THEN 'encoded'
            WHEN payload_type = 'VARCHAR' THEN 'bad_string'
            WHEN payload_type <> 'NULL' THEN 'other'
            ELSE 'missing' END AS payload_form,
       coalesce(pending, 0)::BIGINT AS pending_txs, coalesce(queued, 0)::BIGINT AS queued_txs,
       coalesce(skipped, 0)::BIGINT AS skipped_entries,
       coalesce(len([k FOR k IN json_keys(payload) IF k NOT IN ('pending', 'queued')]), 0) AS other_pools
FROM dump_records LEFT JOIN yields USING (node_id, file_path, line_no)
WHERE is_record
