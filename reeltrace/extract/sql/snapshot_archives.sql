-- What reeltrace.extract.snapshots.snapshot_archives returns.
SELECT server_id, dump_date, entry_name, replace(dump_name, '/', '%2F') || '.zip' AS archive_name,
       strlen(content) AS byte_count, sha256(content) AS sha256
FROM (
    SELECT *, unnest(['tables/' || table_name || '.txt', 'unl/' || table_name || '.unl']) AS entry_name,
           chr(65279) || unnest([schema_text, text]) AS content
    FROM ${snapshot_tables} WHERE exported
)
