-- What reeltrace.extract.snapshots.schema_ddl returns.
SELECT server_id, table_name, count(column_name)::INTEGER AS column_count,
       concat('{ SCHEMA AUTOMATICO PARA: ', table_name, e' }\r\ncreate table ', table_name, e' (\r\n',
              string_agg('  ' || column_name || ' ' || type_label || e',\r\n', '' ORDER BY field_position),
              e');\r\n') AS schema_text
FROM ${catalog_inventory}
GROUP BY server_id, table_name
