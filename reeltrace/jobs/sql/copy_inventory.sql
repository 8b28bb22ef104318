-- What reeltrace.jobs.upserts.copy_inventory returns.
SELECT file_key, location_path, row_seq, server_id, registered_at, size_bytes, location_class, first_dump, last_dump
FROM ${current_copies}
JOIN (
    SELECT file_key, location_path, min(dump_date) AS first_dump, max(dump_date) AS last_dump
    FROM ${keyed_locations} GROUP BY ALL
) USING (file_key, location_path)
