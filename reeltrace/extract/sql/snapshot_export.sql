-- What reeltrace.extract.snapshots.snapshot_export returns.
SELECT server_id, dump_date, table_name, dump_name, if(exported, 'exported', 'failed') AS outcome,
       if(exported, lines, NULL) AS line_count, if(exported, strlen(text) - 2 * lines, NULL) AS byte_count
FROM ${snapshot_tables}
