-- What reeltrace.jobs.reports.report_workbooks returns.
SELECT printf('planilha_organizada-%08d.xlsx', (report_row - 1) // 100000 + 1) AS workbook,
       min(report_row) AS first_row, max(report_row) AS last_row
FROM ${report_export}
GROUP BY workbook
