-- uses: pool_events
SELECT node_id, file_path, line_no, l."timestamp", l.content, metric_category, metric_name
FROM stamped_lines l LEFT JOIN pool_events USING (node_id, file_path, line_no)
