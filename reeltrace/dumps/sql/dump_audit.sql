-- What reeltrace.dumps.audit.dump_audit returns.
WITH loaded AS (SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS row_seq FROM ${dump_load})
FROM ${report_of_loaded_rows}
