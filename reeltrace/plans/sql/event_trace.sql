-- What reeltrace.plans.losses.event_trace returns.
SELECT m.file_key, location_path, file_name, m.task.title AS title, status, location_class, size_bytes, misrouted
FROM ${matched_recordings} m
LEFT JOIN ${judged_copies} c ON c.file_key = m.file_key
WHERE contains(lower(file_name), 'taça velmorim') OR contains(lower(m.task.title), 'taça velmorim')
