-- What reeltrace.dumps.lines.dump_rows returns.
SELECT file_path, line_no, [if(list_contains(null_words, raw[i]), NULL, raw[i]) FOR i IN generate_series(1, kept)] AS fields
FROM ${filled_lines}
WHERE file_path LIKE '%.unl' AND len(raw) <= width
