-- uses: pool_events
WITH reasons AS (
    SELECT *, regexp_replace(regexp_extract(content, 'err="([^"]*)"', 1), '0x[[:xdigit:]]+', '<hex>', 'g') AS reason
    FROM pool_events
    WHERE kind = 'invalid' AND rule_no IS NULL
)
SELECT trim(regexp_replace(regexp_replace(reason, '\d+', '<n>', 'g'), '[[:space:]]+', ' ', 'g'), ' ') AS template,
       count(*) AS events, count(DISTINCT node_id) AS nodes, min("timestamp") AS first_minute, max("timestamp") AS last_minute
FROM reasons
GROUP BY ALL
