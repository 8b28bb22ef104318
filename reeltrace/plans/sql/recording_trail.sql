-- What reeltrace.plans.report.recording_trail returns.
SELECT m.file_key, l.row_seq AS location_seq, file_name, status, duration_seconds, location_path,
       coalesce(location_class, 'OUTRA') AS location_class, coalesce(size_bytes, 0) AS size_bytes
FROM ${matched_recordings} m
LEFT JOIN ${keyed_locations} l ON l.file_key IS NOT DISTINCT FROM m.file_key
