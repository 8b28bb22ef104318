-- The dump line of every record, with its origin.
SELECT table_name, row_seq, server_id, dump_date,
       translate(array_to_string([concat(field, '|') FOR field IN fields], ''), e'\n\r', ' ') AS line
FROM (
    SELECT 'JobResultFiles' AS table_name, row_seq, server_id, dump_date,
           [file_id, file_name, strftime(created_at, '%Y-%m-%d %H:%M:%S')] AS fields
    FROM result_files
    UNION ALL
    SELECT 'JobResultFileLocations', row_seq, server_id, dump_date,
           [location_id, file_size, file_id, strftime(registered_at, '%Y-%m-%d %H:%M:%S'), location_path]
    FROM result_locations
    UNION ALL
    SELECT 'Jobs', row_seq, server_id, dump_date,
           [job_id, channel_no::TEXT, job_kind, profile_name, operator_code, strftime(created_at, '%Y-%m-%d %H:%M:%S'),
            strftime(updated_at, '%Y-%m-%d %H:%M:%S'), priority_no::TEXT, job_status, error_text, dropped_frames::TEXT,
            ['False', 'True'][is_manual::INTEGER + 1], frame_rate::TEXT, start_timecode, timecode_source, stop_timecode]
    FROM capture_jobs
    UNION ALL
    SELECT 'PlannedTasks', row_seq, server_id, dump_date,
           [task_id, channel_no::TEXT, strftime(planned_start, '%Y-%m-%d %H:%M:%S'), duration_tc, task_kind, job_id,
            profile_name, operator_code, strftime(created_at, '%Y-%m-%d %H:%M:%S'),
            ['False', 'True'][is_recurring::INTEGER + 1], notes, title]
    FROM planned_tasks
)
