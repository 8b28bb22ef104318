-- What reeltrace.streaming.monitors.stream_proxy_deadline returns.
SELECT file_key, started_at, proxy_at, if(proxy_at IS NULL, 'missing', 'late') AS verdict
FROM (SELECT file_key, min(created_at) AS started_at FROM ${keyed_files} WHERE file_key IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT file_key, min(registered_at) AS proxy_at FROM ${keyed_locations} WHERE location_class = 'BAIXA' GROUP BY ALL)
    USING (file_key)
WHERE started_at IS NOT NULL AND (proxy_at IS NULL OR proxy_at > started_at + INTERVAL 6 HOURS)
