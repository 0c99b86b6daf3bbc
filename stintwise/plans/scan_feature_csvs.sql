-- Which saved files can be read.
-- uses: saved_file_lines
WITH shapes AS (
    SELECT file_id, arg_min(fields, line_number) AS names, max(len(fields)) AS widest, count(*) - 1 AS lines_n
    FROM saved_file_lines GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN folder NOT IN ('fastf1', 'ergast') OR NOT ends_with(file_name, '.csv') THEN 'ignored'
                   WHEN (len(content) - len(replace(content, '"', ''))) % 2 = 1 THEN 'unreadable'
                   WHEN widest > len(names) THEN 'unreadable'
                   WHEN lines_n > 0 THEN 'read'
                   ELSE 'empty' END AS status
    FROM feature_files LEFT JOIN shapes USING (file_id)
)
SELECT file_id, series_id, folder, file_name, status,
       if(status = 'read', lines_n, 0) AS records_n,
       if(status = 'read', names, NULL) AS header,
       if(status = 'read', NOT list_contains(names, 'dataset'), NULL) AS dataset_backfilled
FROM judged
