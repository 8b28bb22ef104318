-- What reeltrace.dumps.restore.dump_restore returns.
WITH declared AS (
    SELECT file_path, dump_name, table_name, column_name, field_position,
           CASE WHEN data_type IN ('int', 'bigint') THEN 'integer' WHEN data_type = 'numeric' THEN 'decimal'
                WHEN data_type = 'bit' THEN 'boolean' WHEN data_type = 'datetime' THEN 'timestamp' ELSE 'text'
           END AS value_type
    FROM ${dump_schemas} JOIN dump_files ON file_path = dump_name || '/unl/' || table_name || '.unl'
    QUALIFY row_number() OVER (PARTITION BY file_path, column_name ORDER BY field_position) = 1
),
cells AS (
    SELECT *, fields[field_position + 1] AS cell,
           CASE WHEN value_type = 'integer' AND regexp_full_match(cell, '-?\d+') THEN try_cast(cell AS BIGINT)::DOUBLE
                WHEN value_type = 'decimal' AND try_cast(regexp_extract(cell, '^(-?\d+)([.,]\d+)?$', 1) AS BIGINT) NOTNULL
                    THEN replace(cell, ',', '.')::DOUBLE
                WHEN value_type = 'boolean' THEN list_position(['False', 'True'], cell) - 1
                WHEN value_type = 'timestamp' AND regexp_full_match(cell, '(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d')
                    THEN epoch(try_strptime(cell, ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']))
           END AS scaled
    FROM declared LEFT JOIN ${dump_rows} USING (file_path)
)
SELECT dump_name, table_name, column_name, value_type, count(line_no) AS row_count,
       if(value_type = 'text', count(cell), count(scaled)) AS filled_count, count(cell) - filled_count AS invalid_count,
       min(scaled) AS min_value, max(scaled) AS max_value
FROM cells GROUP BY dump_name, table_name, column_name, value_type
