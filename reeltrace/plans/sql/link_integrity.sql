-- What reeltrace.plans.integrity.link_integrity returns.
WITH files AS ${keyed_files}, locations AS ${keyed_locations}, jobs AS ${keyed_jobs}, tasks AS ${keyed_tasks},
probes(server_id, link_name, id, found) AS (
    SELECT server_id, 'file_to_location', file_key, file_key IN (SELECT file_key FROM locations) FROM files
    UNION ALL SELECT server_id, 'location_to_file', file_key, file_key IN (SELECT file_key FROM files) FROM locations
    UNION ALL SELECT server_id, 'file_to_task', file_guid, file_guid IN (SELECT task_key FROM tasks) FROM files
              WHERE file_guid IS NOT NULL
    UNION ALL SELECT server_id, 'task_to_job', job_key, job_key IN (SELECT job_key FROM jobs) FROM tasks
    UNION ALL SELECT server_id, 'job_to_task', job_key, job_key IN (SELECT job_key FROM tasks) FROM jobs
),
links AS (
    SELECT server_id, unnest(['file_to_location', 'location_to_file', 'file_to_task', 'task_to_job', 'job_to_task']) AS link_name
    FROM (SELECT DISTINCT server_id FROM probes)
)
SELECT l.server_id, l.link_name, count(p.server_id) AS checked, count(p.server_id) - count(id) AS null_keys,
       count(id) FILTER (found IS NOT TRUE) AS broken
FROM links l LEFT JOIN probes p ON p.server_id = l.server_id AND p.link_name = l.link_name
GROUP BY l.server_id, l.link_name
