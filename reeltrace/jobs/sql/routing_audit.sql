-- What reeltrace.jobs.reports.routing_audit returns.
SELECT file_key, location_path, server_id, codec, workflow,
       (SELECT list(DISTINCT allowed_dir ORDER BY allowed_dir) FROM routing_rules r WHERE r.codec = c.codec) AS expected_dirs
FROM ${judged_copies} c
WHERE misrouted
