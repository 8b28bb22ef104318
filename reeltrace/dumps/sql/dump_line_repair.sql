-- What reeltrace.dumps.checks.dump_line_repair returns.
SELECT file_path, line_no, table_name, surplus::INTEGER AS surplus,
       [if(list_contains(null_words, field), NULL, field) FOR field IN repaired[:kept]] AS fields
FROM (
    SELECT *, len(raw) - width AS surplus,
           CASE table_name WHEN 'JobResultFiles' THEN 1 WHEN 'JobResultFileLocations' THEN 4 WHEN 'Jobs' THEN 9 ELSE 11 END AS p,
           raw[:p] || [array_to_string(raw[p + 1:p + 1 + surplus], '|')] || raw[p + 2 + surplus:] AS repaired
    FROM ${filled_lines} JOIN ${dump_discovery} USING (file_path)
)
WHERE surplus > 0 AND width > p
