-- uses: dump_files, dump_summaries as shredded_snapshots, typed_summaries
SELECT f.node_id, f.file_path, folder_date, regexp_replace(name, '[^\pL\pN_-]', '_', 'g') AS source_key,
       (SELECT count(*) FROM pool_dump_lines l WHERE l.node_id = f.node_id AND l.file_path = f.file_path) AS line_count,
       count(snapshot_timestamp) AS timed_lines,
       CASE WHEN folder_date <> 'unknown_date'
            THEN count(*) FILTER (snapshot_timestamp::DATE <> try_cast(folder_date AS DATE)) END AS misfiled_lines
FROM dump_files f LEFT JOIN typed_summaries s ON s.node_id = f.node_id AND s.original_source_file = f.file_path
GROUP BY f.node_id, f.file_path, folder_date, name
