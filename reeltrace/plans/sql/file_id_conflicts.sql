-- What reeltrace.plans.integrity.file_id_conflicts returns.
SELECT file_key, count(*) AS row_count, count(DISTINCT clean_name) AS names, count(DISTINCT server_id) AS servers,
       first(file_name ORDER BY row_seq) AS kept_name, last(file_name ORDER BY row_seq) AS last_name
FROM ${keyed_files}
WHERE file_key IS NOT NULL
GROUP BY file_key
HAVING names > 1 OR servers > 1
