-- What reeltrace.extract.end_to_end.export_and_audit returns.
WITH dump_files AS (
    SELECT server_id, dump_date, concat(server_id, '-', dump_date, '/', table_name, '.unl') AS file_path,
           encode(chr(65279) || string_agg(line || e'\r\n', '' ORDER BY row_seq)) AS file_bytes
    FROM ${dumped_lines} GROUP BY ALL
),
loaded AS (
    SELECT l.*, row_number() OVER (ORDER BY server_id, dump_date, line_no) AS row_seq
    FROM ${dump_load} l JOIN dump_files USING (file_path)
)
FROM ${report_of_loaded_rows}
