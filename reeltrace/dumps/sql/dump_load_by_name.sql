-- What reeltrace.dumps.loading.dump_load_by_name returns.
WITH declared AS (
    SELECT dump_name, table_name, list(column_name ORDER BY field_position) AS names FROM ${dump_schemas} GROUP BY ALL
),
bound AS (
    SELECT file_path, line_no, table_name, if(names IS NULL, 'position', 'name') AS bound_by, bound_name,
           fields[if(names IS NULL, expected_position + 1, list_position(names, expected_name))] AS value
    FROM (SELECT *, split_part(file_path, '/', 1) AS dump_name FROM ${dump_rows} JOIN ${dump_discovery} USING (file_path))
    JOIN ${standard_bindings} USING (table_name)
    LEFT JOIN declared USING (dump_name, table_name)
)
FROM bound PIVOT (
    max(value) FOR bound_name IN ('file_id', 'file_name', 'file_size', 'location_path', 'job_id', 'job_status',
                                  'start_timecode', 'stop_timecode', 'task_id', 'duration_tc', 'title')
)
