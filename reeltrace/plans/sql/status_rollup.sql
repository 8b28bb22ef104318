-- What reeltrace.plans.capacity.status_rollup returns.
SELECT CASE grouping(site_name, server_id, recorded_on)
            WHEN 0 THEN 'day' WHEN 1 THEN 'server' WHEN 3 THEN 'site' ELSE 'fleet' END AS grain,
       site_name, server_id, recorded_on, count(*) AS recordings,
       count(*) FILTER (status = 'FINALIZADO') AS finished,
       count(*) FILTER (status = 'PENDENTE') AS pending,
       count(*) FILTER (status = 'DESCONHECIDO') AS unmatched,
       sum(duration_seconds) / 3600 AS planned_hours, sum(max_bytes) AS total_bytes
FROM (SELECT *, created_at::DATE AS recorded_on FROM ${matched_recordings}) m
JOIN ${location_pivot} p ON p.file_key IS NOT DISTINCT FROM m.file_key
LEFT JOIN capture_servers USING (server_id)
GROUP BY ROLLUP (site_name, server_id, recorded_on)
HAVING count(*) > 0
