-- What reeltrace.dumps.audit.misread_recordings returns.
WITH old_report AS ${dump_audit},
new_report AS (
    WITH loaded AS (SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS row_seq FROM ${dump_load_by_name})
    FROM ${report_of_loaded_rows}
)
SELECT id, nome_do_arquivo, if(old_status IS NULL, 'missed', 'changed') AS change_kind, changed_columns,
       old_status AS status_by_position, new_status AS status_by_name
FROM ${report_differences}
UNION ALL
SELECT id, nome_do_arquivo, 'spurious', [], status, NULL
FROM old_report o ANTI JOIN new_report n ON o.id IS NOT DISTINCT FROM n.id
