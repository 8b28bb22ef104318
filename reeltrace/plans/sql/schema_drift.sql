-- What reeltrace.plans.catalog.schema_drift returns.
WITH listed AS (FROM ${catalog_inventory} WHERE column_name IS NOT NULL),
layouts AS (
    SELECT server_id, table_name, list([column_name, type_label] ORDER BY field_position) AS layout FROM listed GROUP BY ALL
),
models AS (
    SELECT table_name, min(server_id) AS model_server FROM layouts GROUP BY table_name, layout
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, min(server_id)) = 1
),
firsts AS (FROM listed QUALIFY row_number() OVER (PARTITION BY server_id, table_name, column_name ORDER BY field_position) = 1),
expected AS (
    SELECT l.server_id, l.table_name, column_name, field_position AS standard_position, type_label AS standard_type
    FROM layouts l JOIN models m USING (table_name)
    JOIN firsts f ON f.server_id = model_server AND f.table_name = l.table_name
)
SELECT server_id, table_name, column_name,
       CASE WHEN standard_position IS NULL THEN 'added' WHEN field_position IS NULL THEN 'missing'
            WHEN field_position <> standard_position THEN 'moved' WHEN type_label <> standard_type THEN 'retyped' END AS drift,
       field_position, type_label, standard_position, standard_type
FROM firsts FULL JOIN expected USING (server_id, table_name, column_name)
WHERE drift IS NOT NULL
