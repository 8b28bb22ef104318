-- What reeltrace.jobs.reports.report_versions returns.
(WITH cutoff AS (SELECT DATE '2025-03-24') FROM ${report_of_run})
UNION ALL
(WITH cutoff AS (SELECT DATE '2025-04-07') FROM ${report_of_run})
UNION ALL
SELECT epoch(DATE '2025-04-21')::BIGINT, * FROM ${recording_audit} WHERE EXISTS (FROM result_locations)
