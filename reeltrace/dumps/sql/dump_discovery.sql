-- What reeltrace.dumps.discovery.dump_discovery returns.
WITH candidates AS (
    SELECT file_path, table_name, NOT starts_with(name, table_name) AS by_fallback
    FROM (SELECT file_path, string_split(file_path, '/')[-1] AS name FROM dump_files WHERE file_path LIKE '%.unl')
    JOIN (SELECT DISTINCT table_name FROM ${standard_bindings})
      ON starts_with(name, table_name) OR starts_with(name, lower(table_name))
    QUALIFY by_fallback = min(by_fallback) OVER (PARTITION BY table_name, regexp_replace(file_path, '/?[^/]*$', ''))
)
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY file_path) AS load_rank FROM candidates
