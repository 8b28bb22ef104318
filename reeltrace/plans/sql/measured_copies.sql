-- The copies with a size whose recording is matched by GUID to a task with a length.
SELECT file_key, location_path, m.task.profile_name AS profile_name, location_class, size_bytes, registered_at, status,
       size_bytes / duration_seconds AS byte_rate
FROM ${current_copies} c JOIN ${matched_recordings} m USING (file_key)
WHERE size_bytes > 0 AND matched_by = 'guid' AND duration_seconds > 0
