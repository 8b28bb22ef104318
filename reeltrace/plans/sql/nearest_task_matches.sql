-- What reeltrace.plans.match_review.nearest_task_matches returns.
SELECT file_key, t.task_key, t.planned_start,
       CASE WHEN t.task_key IS NULL THEN 'DESCONHECIDO'
            WHEN j.job_status = 'Completed' THEN 'FINALIZADO' ELSE 'PENDENTE' END AS nearest_status,
       status AS report_status
FROM ${matched_recordings} m
LEFT JOIN ${current_tasks} t
       ON t.server_id = m.server_id AND t.title_key = m.clean_name
      AND abs(epoch_us(t.planned_start) - epoch_us(m.created_at)) <= 86400000000
LEFT JOIN ${current_jobs} j ON j.job_key = t.job_key
WHERE matched_by = 'title'
QUALIFY row_number() OVER (
    PARTITION BY file_key ORDER BY abs(epoch_us(t.planned_start) - epoch_us(m.created_at)), t.row_seq DESC
) = 1
