-- What reeltrace.plans.catalog.catalog_inventory returns.
SELECT server_id, table_name,
       if(column_name IS NULL, NULL, row_number() OVER (PARTITION BY server_id, table_name ORDER BY ordinal_position) - 1)::INTEGER
           AS field_position,
       column_name,
       if(column_name IS NULL, NULL, concat(data_type, if(max_length BETWEEN 1 AND 2147483647, '(' || max_length || ')', '')))
           AS type_label
FROM source_tables LEFT JOIN source_columns USING (server_id, table_name)
WHERE table_type = 'TABLE'
