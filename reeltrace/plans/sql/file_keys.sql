-- What reeltrace.plans.fields.file_keys returns.
SELECT row_seq, file_key, clean_name, file_guid FROM ${keyed_files}
