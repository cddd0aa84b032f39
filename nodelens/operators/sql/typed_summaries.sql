-- Every shredded summary with its instant.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(snapshot_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
         THEN try_cast(snapshot_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS snapshot_timestamp
)
FROM shredded_snapshots
