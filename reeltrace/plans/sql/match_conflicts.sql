-- What reeltrace.plans.match_review.match_conflicts returns.
SELECT file_key, file_name, file_guid AS guid_task, rival.task_key AS title_task, status AS guid_status,
       if(j.job_status = 'Completed', 'FINALIZADO', 'PENDENTE') AS title_status
FROM ${matched_recordings} m
JOIN ${title_winners} rival ON rival.title_key = m.clean_name
LEFT JOIN ${current_jobs} j ON j.job_key = rival.job_key
WHERE matched_by = 'guid' AND rival.task_key IS DISTINCT FROM file_guid
