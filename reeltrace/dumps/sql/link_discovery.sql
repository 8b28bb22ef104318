-- What reeltrace.dumps.links.link_discovery returns.
WITH declared AS (
    SELECT dump_name || '/unl/' || table_name || '.unl' AS file_path, table_name, column_name,
           min(field_position) AS field_position
    FROM ${dump_schemas} GROUP BY ALL
),
cells AS MATERIALIZED (
    SELECT file_path, table_name, column_name, nullif(trim(lower(fields[field_position + 1]), ${white_space}), '') AS cell
    FROM declared JOIN ${dump_rows} USING (file_path)
),
uniqueness AS (
    SELECT table_name, column_name, sum(different) / sum(row_count) AS key_uniqueness
    FROM (SELECT file_path, table_name, column_name, count(DISTINCT cell) AS different, count(*) AS row_count
          FROM cells GROUP BY ALL)
    GROUP BY ALL
),
pooled AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS different
    FROM (SELECT DISTINCT table_name, column_name, cell FROM cells WHERE cell IS NOT NULL)
    JOIN uniqueness USING (table_name, column_name)
),
links AS (
    SELECT source.table_name AS from_table, source.column_name AS from_column, target.table_name AS to_table,
           target.column_name AS to_column, source.different AS from_values, count(*) AS shared_values,
           target.key_uniqueness
    FROM pooled source JOIN pooled target USING (cell)
    WHERE source.table_name <> target.table_name AND target.key_uniqueness >= 0.95
    GROUP BY ALL
)
SELECT * EXCLUDE (key_uniqueness), shared_values / from_values AS coverage, key_uniqueness
FROM links WHERE 2 * shared_values >= from_values
