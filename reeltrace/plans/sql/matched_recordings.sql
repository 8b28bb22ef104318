-- The first row of each file, with its whole task row, its job's status and its own.
SELECT m.*,
       m.task.row_seq AS task_seq,
       m.task.job_key AS job_key,
       j.job_status,
       coalesce(m.task.duration_seconds, 0) AS duration_seconds,
       CASE WHEN matched_by = 'none' THEN 'DESCONHECIDO'
            WHEN j.job_status = 'Completed' THEN 'FINALIZADO' ELSE 'PENDENTE' END AS status
FROM (
    SELECT f.*,
           CASE WHEN by_id.task_key IS NOT NULL THEN 'guid'
                WHEN by_title.title_key IS NOT NULL THEN 'title' ELSE 'none' END AS matched_by,
           CASE WHEN by_id.task_key IS NOT NULL THEN by_id ELSE by_title END AS task
    FROM (FROM ${keyed_files} QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY row_seq) = 1) f
    LEFT JOIN ${current_tasks} by_id ON by_id.task_key = f.file_guid
    LEFT JOIN ${title_winners} by_title ON by_title.title_key = f.clean_name
) m
LEFT JOIN ${current_jobs} j ON j.job_key = m.task.job_key
