-- uses: dump_transactions as shredded_txs, dump_summaries as shredded_snapshots, convert_snapshots
WITH stored AS (
    SELECT node_id, snapshot_timestamp, count(*) AS n, sum(authorization_count) AS authorizations,
           sum(input_data_size_bytes) AS calldata, max(gas_limit) AS max_gas_limit
    FROM typed_transactions
    GROUP BY ALL
)
SELECT s.*, coalesce(n, 0) AS transaction_rows, coalesce(authorizations, 0)::BIGINT AS authorization_rows,
       coalesce(calldata, 0)::BIGINT AS calldata_bytes, max_gas_limit
FROM convert_snapshots s LEFT JOIN stored USING (node_id, snapshot_timestamp)
