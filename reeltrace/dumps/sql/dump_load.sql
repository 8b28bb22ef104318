-- What reeltrace.dumps.loading.dump_load returns.
SELECT file_path, line_no, table_name,
       CASE table_name WHEN 'JobResultFiles' THEN fields[1] WHEN 'JobResultFileLocations' THEN fields[3] END AS file_id,
       CASE table_name WHEN 'JobResultFiles' THEN fields[2] END AS file_name,
       CASE table_name WHEN 'JobResultFileLocations' THEN fields[2] END AS file_size,
       CASE table_name WHEN 'JobResultFileLocations' THEN fields[5] END AS location_path,
       CASE table_name WHEN 'Jobs' THEN fields[1] WHEN 'PlannedTasks' THEN fields[6] END AS job_id,
       CASE table_name WHEN 'Jobs' THEN fields[9] END AS job_status,
       CASE table_name WHEN 'Jobs' THEN fields[14] END AS start_timecode,
       CASE table_name WHEN 'Jobs' THEN fields[16] END AS stop_timecode,
       CASE table_name WHEN 'PlannedTasks' THEN fields[1] END AS task_id,
       CASE table_name WHEN 'PlannedTasks' THEN fields[4] END AS duration_tc,
       CASE table_name WHEN 'PlannedTasks' THEN fields[12] END AS title
FROM ${dump_rows} JOIN ${dump_discovery} USING (file_path)
