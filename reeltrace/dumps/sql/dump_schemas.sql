-- What reeltrace.dumps.schemas.dump_schemas returns.
WITH lines AS (
    SELECT *, regexp_extract(line, '^  (.+) ([^ ]+),$', ['name', 'type']) AS found
    FROM ${filled_lines}
    WHERE regexp_full_match(file_path, '[^/]+/tables/[^/]+\.txt')
    QUALIFY first(line) OVER (PARTITION BY file_path ORDER BY line_no DESC) = ');'
)
SELECT split_part(file_path, '/', 1) AS dump_name, split_part(file_path, '/', 3)[:-5] AS table_name,
       (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1)::INTEGER AS field_position,
       found.name AS column_name, regexp_replace(found.type, '\(\d{1,18}\)$', '') AS data_type,
       try_cast(regexp_extract(found.type, '\((\d{1,18})\)$', 1) AS BIGINT) AS max_length
FROM lines WHERE found.name <> ''
