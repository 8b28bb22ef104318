-- The last task row with each title.
SELECT * FROM ${keyed_tasks}
WHERE title_key <> ''
QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY row_seq DESC) = 1
