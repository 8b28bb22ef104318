-- What reeltrace.plans.catalog.position_check returns.
WITH listed AS ${catalog_inventory}
SELECT *, CASE WHEN actual_position IS NULL THEN 'absent' WHEN actual_position = expected_position THEN 'ok' ELSE 'shifted' END
              AS verdict
FROM (
    SELECT server_id, table_name, expected_position, expected_name,
           (SELECT column_name FROM listed c
            WHERE c.server_id = s.server_id AND c.table_name = b.table_name AND field_position = expected_position) AS found_name,
           (SELECT min(field_position) FROM listed c
            WHERE c.server_id = s.server_id AND c.table_name = b.table_name AND lower(column_name) = lower(expected_name))
               AS actual_position
    FROM (SELECT DISTINCT server_id FROM source_tables) s, ${standard_bindings} b
)
