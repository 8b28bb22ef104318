-- The report over the caller's "loaded": rows of all four tables, each with its table_name and a sortable row_seq.
WITH result_files AS (SELECT row_seq, file_id, file_name FROM loaded WHERE table_name = 'JobResultFiles'),
     result_locations AS (
         SELECT row_seq, file_id, file_size, location_path FROM loaded WHERE table_name = 'JobResultFileLocations'
     ),
     capture_jobs AS (SELECT row_seq, job_id, job_status FROM loaded WHERE table_name = 'Jobs'),
     planned_tasks AS (SELECT row_seq, task_id, duration_tc, job_id, title FROM loaded WHERE table_name = 'PlannedTasks')
FROM ${recording_audit}
