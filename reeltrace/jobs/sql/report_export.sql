-- What reeltrace.jobs.reports.report_export returns.
SELECT row_number() OVER (ORDER BY first_seq) AS report_row,
       r.* REPLACE (nullif(id, '') AS id, nullif(nome_do_arquivo, '') AS nome_do_arquivo)
FROM ${recording_audit} r
JOIN (SELECT file_key, min(row_seq) AS first_seq FROM ${keyed_files} GROUP BY file_key) ON file_key IS NOT DISTINCT FROM id
