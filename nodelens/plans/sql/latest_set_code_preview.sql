-- uses: sightings
SELECT (row_number() OVER (ORDER BY snapshot_timestamp DESC, node_id, tx_hash, tx_type_hex, authorization_count))::INT AS row_no, *
FROM (SELECT DISTINCT node_id, snapshot_timestamp, tx_hash, tx_type_hex, authorization_count FROM sightings WHERE is_eip7702)
QUALIFY row_no <= 20
