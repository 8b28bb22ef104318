-- What reeltrace.extract.lines.export_lines returns.
SELECT table_name, row_seq, line FROM ${dumped_lines}
