-- What reeltrace.plans.losses.unrecorded_tasks returns.
WITH files AS ${keyed_files}
SELECT task_key, t.server_id, planned_start, title, job_status
FROM ${current_tasks} t LEFT JOIN ${current_jobs} j USING (job_key)
WHERE NOT EXISTS (FROM files WHERE file_guid = t.task_key)
  AND NOT EXISTS (FROM files WHERE clean_name = t.title_key AND clean_name <> '')
