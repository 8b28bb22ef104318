-- What reeltrace.plans.report.audit_changes returns.
WITH cutoff AS (SELECT DATE '2025-03-31'), old_report AS ${report_before_cutoff}, new_report AS ${recording_audit}
SELECT id, if(old_status IS NULL, 'added', 'changed') AS change_kind, changed_columns, old_status, new_status
FROM ${report_differences}
