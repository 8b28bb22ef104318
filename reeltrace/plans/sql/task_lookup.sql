-- What reeltrace.plans.matching.task_lookup returns.
WITH tasks AS ${keyed_tasks}
SELECT lookup_kind, lookup_key, row_seq AS task_seq, job_key, duration_tc,
       count(*) OVER (PARTITION BY lookup_kind, lookup_key) AS row_count
FROM (SELECT 'id' AS lookup_kind, task_key AS lookup_key, * FROM tasks UNION ALL SELECT 'title', title_key, * FROM tasks)
WHERE lookup_key <> ''
QUALIFY row_number() OVER (PARTITION BY lookup_kind, lookup_key ORDER BY row_seq DESC) = 1
