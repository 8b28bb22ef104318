-- What reeltrace.streaming.monitors.stream_intake_windows returns.
SELECT server_id, window_start, location_class, count(*) AS locations, sum(largest) AS total_bytes
FROM (
    SELECT server_id, window_start, location_class, location_key, max(size_bytes) AS largest
    FROM (
        SELECT *, time_bucket(INTERVAL 6 HOURS, registered_at) AS window_start,
               trim(lower(location_id), ${white_space}) AS location_key
        FROM ${keyed_locations} WHERE registered_at IS NOT NULL AND location_id IS NOT NULL
    )
    GROUP BY ALL
)
GROUP BY ALL
