-- The last row of each task.
SELECT * FROM ${keyed_tasks}
WHERE task_key <> ''
QUALIFY row_number() OVER (PARTITION BY task_key ORDER BY row_seq DESC) = 1
