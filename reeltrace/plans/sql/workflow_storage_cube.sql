-- What reeltrace.plans.capacity.workflow_storage_cube returns.
SELECT coalesce(c.workflow, 'ALL') AS workflow, coalesce(c.codec, 'ALL') AS codec,
       coalesce(c.location_class, 'ALL') AS location_class, count(*) AS copies,
       count(*) FILTER (misrouted) AS misrouted_copies, count(DISTINCT file_key) AS files, sum(size_bytes) AS total_bytes
FROM ${judged_copies} c
GROUP BY CUBE (c.workflow, c.codec, c.location_class)
HAVING count(*) > 0
