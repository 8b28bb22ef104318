-- What reeltrace.extract.lines.export_losses returns.
WITH texts AS (
    SELECT 'JobResultFiles' AS table_name, row_seq, column_name, value
    FROM result_files UNPIVOT (value FOR column_name IN (file_id, file_name))
    UNION ALL
    SELECT 'JobResultFileLocations', row_seq, column_name, value
    FROM result_locations UNPIVOT (value FOR column_name IN (location_id, file_size, file_id, location_path))
    UNION ALL
    SELECT 'Jobs', row_seq, column_name, value
    FROM capture_jobs UNPIVOT (value FOR column_name IN (job_id, job_kind, profile_name, operator_code, job_status,
                                                         error_text, start_timecode, timecode_source, stop_timecode))
    UNION ALL
    SELECT 'PlannedTasks', row_seq, column_name, value
    FROM planned_tasks UNPIVOT (value FOR column_name IN (task_id, duration_tc, task_kind, job_id, profile_name,
                                                          operator_code, notes, title))
)
SELECT table_name, row_seq, column_name,
       CASE WHEN contains(value, '|') THEN 'separator'
            WHEN translate(value, e'\n\r', ' ') IN (
                '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',
                '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'becomes_null'
            WHEN regexp_matches(value, '[\r\n]') THEN 'line_break' END AS loss
FROM texts WHERE loss IS NOT NULL
