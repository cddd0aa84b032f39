-- Every member of the pending and queued pools, object or not.
-- uses: dump_records
WITH pools AS (
    SELECT node_id, file_path, line_no, snapshot_timestamp,
           unnest(['pending', 'queued']) AS pool_status,
           unnest([payload -> '$.pending', payload -> '$.queued']) AS pool
    FROM dump_records
)
SELECT * EXCLUDE (pool), unnest(pool -> '$.*') AS sender FROM pools
