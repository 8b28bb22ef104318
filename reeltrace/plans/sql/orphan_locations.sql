-- What reeltrace.plans.integrity.orphan_locations returns.
SELECT file_key, count(*) AS location_rows, count(DISTINCT location_path) AS paths, max(size_bytes) AS max_bytes,
       first(location_path ORDER BY row_seq) FILTER (location_path IS NOT NULL) AS first_path, max(dump_date) AS last_dump
FROM ${keyed_locations} ANTI JOIN ${keyed_files} USING (file_key)
GROUP BY file_key
