-- What reeltrace.plans.copy_health.leftover_temp_files returns.
WITH copies AS (SELECT *, path_key LIKE '%.riptmp' AS is_temporary FROM ${current_copies})
SELECT c.file_key, location_path, c.server_id, size_bytes, status,
       EXISTS (FROM copies o WHERE o.file_key = c.file_key AND NOT o.is_temporary AND o.location_class = 'ALTA'
                                   AND o.size_bytes > 0 AND o.size_bytes >= c.size_bytes) AS has_final_copy
FROM copies c LEFT JOIN ${matched_recordings} m ON m.file_key = c.file_key
WHERE is_temporary
