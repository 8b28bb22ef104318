-- What reeltrace.jobs.reports.recording_audit returns.
WITH quantities AS (
    SELECT m.file_key, file_name, alta_path, baixa_path, max_bytes AS size_bytes, duration_seconds, status
    FROM ${matched_recordings} m
    JOIN ${location_pivot} p ON p.file_key IS NOT DISTINCT FROM m.file_key
)
SELECT file_key AS id, file_name AS nome_do_arquivo, alta_path AS local_alta_qualidade,
       baixa_path AS local_baixa_qualidade, size_label AS tamanho, duration_label AS duracao, status
FROM ${labelled_quantities}
