-- Where each column that the audit reads stands, what the server calls it, and what it is called here.
FROM (VALUES
    ('JobResultFiles', 0, 'Id', 'file_id'),
    ('JobResultFiles', 1, 'FileName', 'file_name'),
    ('JobResultFileLocations', 1, 'FileSize', 'file_size'),
    ('JobResultFileLocations', 2, 'JobResultFileId', 'file_id'),
    ('JobResultFileLocations', 4, 'Location', 'location_path'),
    ('Jobs', 0, 'Id', 'job_id'),
    ('Jobs', 8, 'JobStatus', 'job_status'),
    ('Jobs', 13, 'StartTimecode', 'start_timecode'),
    ('Jobs', 15, 'StopTimecode', 'stop_timecode'),
    ('PlannedTasks', 0, 'Id', 'task_id'),
    ('PlannedTasks', 3, 'DurationTC', 'duration_tc'),
    ('PlannedTasks', 5, 'JobId', 'job_id'),
    ('PlannedTasks', 11, 'Title', 'title')
) bindings(table_name, expected_position, expected_name, bound_name)
