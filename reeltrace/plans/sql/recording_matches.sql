-- What reeltrace.plans.matching.recording_matches returns.
SELECT file_key, server_id, file_name, matched_by, task_seq, job_key, job_status, duration_seconds, status
FROM ${matched_recordings}
