-- What reeltrace.jobs.upserts.job_status_upsert returns.
SELECT job_key, row_seq, server_id, dump_date, job_status FROM ${current_jobs}
