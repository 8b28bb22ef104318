-- What reeltrace.plans.losses.missing_copies returns.
SELECT file_key, server_id, file_name,
       CASE WHEN alta_copies + baixa_copies = 0 THEN 'both' WHEN alta_copies = 0 THEN 'ALTA' ELSE 'BAIXA' END AS lacking,
       alta_copies, baixa_copies, other_copies
FROM (
    SELECT m.file_key, m.server_id, file_name,
           count(*) FILTER (location_class = 'ALTA') AS alta_copies,
           count(*) FILTER (location_class = 'BAIXA') AS baixa_copies,
           count(*) FILTER (location_class = 'OUTRA') AS other_copies
    FROM ${matched_recordings} m LEFT JOIN ${current_copies} c ON c.file_key = m.file_key
    WHERE status = 'FINALIZADO' AND m.file_key IS NOT NULL
    GROUP BY ALL
)
WHERE alta_copies = 0 OR baixa_copies = 0
