-- What reeltrace.plans.capacity.largest_recordings returns.
SELECT site_name, (row_number() OVER (PARTITION BY site_name ORDER BY max_bytes DESC, file_key))::INTEGER AS size_rank,
       file_key, file_name, status, max_bytes
FROM ${matched_recordings} JOIN ${location_pivot} USING (file_key) LEFT JOIN capture_servers USING (server_id)
WHERE max_bytes > 0
QUALIFY size_rank <= 10
