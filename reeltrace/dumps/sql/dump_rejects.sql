-- What reeltrace.dumps.lines.dump_rejects returns.
WITH lines AS (FROM ${filled_lines} WHERE file_path LIKE '%.unl')
SELECT file_path, line_no, 'too_wide' AS reason, len(raw)::INTEGER AS field_count, width::INTEGER AS file_width,
       line AS raw_line
FROM lines WHERE len(raw) > width
UNION ALL
SELECT file_path, 0,
       CASE WHEN file_bytes IS NULL THEN 'unreadable' WHEN try(decode(file_bytes)) IS NULL THEN 'bad_encoding' ELSE 'empty' END,
       NULL, NULL, NULL
FROM dump_files ANTI JOIN lines USING (file_path)
WHERE file_path LIKE '%.unl'
