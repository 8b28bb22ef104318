-- Every job row with its key.
SELECT *, trim(lower(job_id), ${white_space}) AS job_key FROM capture_jobs
