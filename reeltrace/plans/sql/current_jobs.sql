-- The last row of each job.
SELECT * FROM ${keyed_jobs}
WHERE job_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY row_seq DESC) = 1
