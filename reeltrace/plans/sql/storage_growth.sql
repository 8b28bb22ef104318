-- What reeltrace.plans.capacity.storage_growth returns.
SELECT site_name, registered_at::DATE AS registered_on, count(*) AS copies, sum(size_bytes) AS added_bytes,
       sum(added_bytes) OVER (PARTITION BY site_name ORDER BY registered_on RANGE INTERVAL 6 DAYS PRECEDING) AS week_bytes,
       sum(added_bytes) OVER (PARTITION BY site_name ORDER BY registered_on) AS running_bytes
FROM ${current_copies} LEFT JOIN capture_servers USING (server_id)
WHERE registered_at IS NOT NULL
GROUP BY site_name, registered_on
