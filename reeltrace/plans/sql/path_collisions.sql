-- What reeltrace.plans.integrity.path_collisions returns.
SELECT path_key, count(DISTINCT file_key) AS files, count(DISTINCT server_id) AS servers,
       last(file_key ORDER BY registered_at NULLS FIRST, row_seq) AS surviving_key, max(registered_at) AS last_registered
FROM ${keyed_locations}
WHERE file_key IS NOT NULL AND path_key <> ''
GROUP BY path_key
HAVING files > 1
