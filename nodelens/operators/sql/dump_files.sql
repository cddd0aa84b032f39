-- Each dump file with the date folder that its name gives.
WITH named AS (
    SELECT DISTINCT node_id, file_path, string_split(file_path, '/')[-1] AS name FROM pool_dump_lines
), cut AS (
    SELECT *, string_split(replace(name, '.gz', ''), '.') AS parts FROM named
)
SELECT node_id, file_path, name,
       CASE WHEN len(parts) <= 3 AND regexp_full_match(parts[1], '\d{4}-\d\d?-\d\d?')
                 AND try_cast(parts[1] AS DATE) IS NOT NULL
            THEN parts[1] ELSE 'unknown_date' END AS folder_date
FROM cut
