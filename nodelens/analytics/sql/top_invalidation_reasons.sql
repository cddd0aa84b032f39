-- uses: pool_events
SELECT metric_name, count(*) AS total, (rank() OVER (ORDER BY count(*) DESC))::INT AS reason_rank
FROM pool_events
WHERE metric_category = 'invalidation'
GROUP BY metric_name
