-- What reeltrace.streaming.job_board.stream_job_board returns.
SELECT server_id, job_status, count(*) AS jobs, max(updated_at) AS last_update FROM ${current_jobs} GROUP BY ALL
