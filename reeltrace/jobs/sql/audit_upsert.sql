-- What reeltrace.jobs.live_report.audit_upsert returns.
SELECT third.*,
       CASE WHEN one.status IS NOT NULL THEN 1 WHEN two.status IS NOT NULL THEN 2 ELSE 3 END AS added_in,
       CASE WHEN third IS DISTINCT FROM two THEN 3 WHEN two IS DISTINCT FROM one THEN 2 ELSE 1 END AS changed_in
FROM ${recording_audit} third
LEFT JOIN (WITH cutoff AS (SELECT DATE '2025-03-24') FROM ${report_before_cutoff}) one ON one.id IS NOT DISTINCT FROM third.id
LEFT JOIN (WITH cutoff AS (SELECT DATE '2025-04-07') FROM ${report_before_cutoff}) two ON two.id IS NOT DISTINCT FROM third.id
