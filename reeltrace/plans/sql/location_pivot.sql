-- What reeltrace.plans.report.location_pivot returns.
SELECT f.file_key,
       first(location_path ORDER BY row_seq) FILTER (location_class = 'ALTA') AS alta_path,
       first(location_path ORDER BY row_seq) FILTER (location_class = 'BAIXA') AS baixa_path,
       coalesce(max(size_bytes), 0) AS max_bytes,
       count(l.file_key) AS location_rows
FROM (SELECT DISTINCT file_key FROM ${keyed_files}) f
LEFT JOIN ${keyed_locations} l ON l.file_key = f.file_key
GROUP BY f.file_key
