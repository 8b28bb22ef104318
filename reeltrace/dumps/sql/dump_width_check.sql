-- What reeltrace.dumps.checks.dump_width_check returns.
SELECT file_path, count(*) AS line_count, declared_columns,
       sum((len(raw) - 1 > declared_columns)::INTEGER)::BIGINT AS wide_lines,
       sum((len(raw) - 1 < declared_columns)::INTEGER)::BIGINT AS short_lines,
       width - 1 = declared_columns AS first_line_fits
FROM ${filled_lines}
LEFT JOIN (
    SELECT dump_name || '/unl/' || table_name || '.unl' AS file_path, count(*)::INTEGER AS declared_columns
    FROM ${dump_schemas} GROUP BY ALL
) USING (file_path)
WHERE regexp_full_match(file_path, '[^/]+/unl/[^/]+\.unl')
GROUP BY file_path, declared_columns, width
