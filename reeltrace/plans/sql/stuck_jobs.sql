-- What reeltrace.plans.losses.stuck_jobs returns.
SELECT job_key, server_id, job_status, (horizon - coalesce(updated_at, created_at)::DATE)::INTEGER AS idle_days,
       coalesce(recordings, 0) AS recordings
FROM ${current_jobs}
JOIN (SELECT server_id, max(dump_date) AS horizon FROM capture_jobs GROUP BY ALL) USING (server_id)
LEFT JOIN (SELECT job_key, count(*) AS recordings FROM ${matched_recordings} GROUP BY ALL) USING (job_key)
WHERE job_status IN ('Scheduled', 'Running') AND idle_days >= 3
