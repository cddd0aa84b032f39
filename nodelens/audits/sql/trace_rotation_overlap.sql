-- uses: stamped_lines
SELECT node_id, a.file_path AS file_a, b.file_path AS file_b, count(DISTINCT line_text) AS shared_lines
FROM stamped_lines a JOIN stamped_lines b USING (node_id, line_text)
WHERE a.kind IS NOT NULL AND a.file_path < b.file_path
GROUP BY ALL
