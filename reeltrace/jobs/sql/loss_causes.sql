-- What reeltrace.jobs.reports.loss_causes returns.
WITH matches AS ${matched_recordings},
found AS (
    SELECT m.task.task_key AS task_key, count(DISTINCT m.row_seq) AS recordings, count(c.file_key) AS copies,
           bool_or(misrouted) AS misrouted, bool_or(location_class = 'ALTA') AS high
    FROM matches m LEFT JOIN ${judged_copies} c ON c.file_key = m.file_key
    GROUP BY 1
)
SELECT t.task_key, t.server_id, t.title, coalesce(f.recordings, 0) AS recordings, coalesce(f.copies, 0) AS copies,
       CASE WHEN j.job_key IS NULL THEN 'no_job'
            WHEN j.job_status IS DISTINCT FROM 'Completed' THEN 'job_not_completed'
            WHEN f.task_key IS NULL AND t.title_key IN (SELECT clean_name FROM matches WHERE matched_by = 'title')
                THEN 'title_taken'
            WHEN f.task_key IS NULL THEN 'no_file'
            WHEN f.copies = 0 THEN 'no_copy'
            WHEN f.misrouted THEN 'misrouted'
            WHEN NOT f.high THEN 'no_high_quality'
            ELSE 'none' END AS cause
FROM ${current_tasks} t
LEFT JOIN ${current_jobs} j ON j.job_key = t.job_key
LEFT JOIN found f ON f.task_key = t.task_key
