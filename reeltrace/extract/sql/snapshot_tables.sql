-- Each user table of each dump, with its schema text and, if it can be read, the text of its lines.
WITH written AS (
    SELECT server_id, dump_date, table_name, count(*) AS lines, string_agg(line || e'\r\n', '' ORDER BY row_seq) AS text
    FROM ${dumped_lines} GROUP BY ALL
)
SELECT server_id, dump_date, table_name, coalesce(client_name, server_id::TEXT) || '-' || dump_date AS dump_name,
       table_name IN ('JobResultFiles', 'JobResultFileLocations', 'Jobs', 'PlannedTasks') AS exported,
       schema_text, coalesce(lines, 0) AS lines, coalesce(text, '') AS text
FROM (SELECT DISTINCT server_id, dump_date FROM written)
JOIN ${schema_ddl} USING (server_id)
LEFT JOIN capture_servers USING (server_id)
LEFT JOIN written USING (server_id, dump_date, table_name)
