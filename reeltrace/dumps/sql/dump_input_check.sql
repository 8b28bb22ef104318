-- What reeltrace.dumps.checks.dump_input_check returns.
WITH items AS (
    SELECT file_path, table_name AS kind FROM ${dump_load}
    UNION ALL SELECT file_path, if(line_no = 0, 'file', 'line') FROM ${dump_rejects} SEMI JOIN ${dump_discovery} USING (file_path)
    UNION ALL SELECT file_path, NULL FROM dump_files
)
SELECT split_part(file_path, '/', 1) AS dump_name,
       count(*) FILTER (kind = 'JobResultFiles') AS file_rows,
       count(*) FILTER (kind = 'JobResultFileLocations') AS location_rows,
       count(*) FILTER (kind = 'Jobs') AS job_rows,
       count(*) FILTER (kind = 'PlannedTasks') AS task_rows,
       count(*) FILTER (kind = 'file') AS skipped_files,
       count(*) FILTER (kind = 'line') AS rejected_lines,
       CASE WHEN least(file_rows, location_rows) = 0 THEN 'unusable'
            WHEN least(job_rows, task_rows) = 0 THEN 'partial' ELSE 'complete' END AS verdict
FROM items GROUP BY dump_name
