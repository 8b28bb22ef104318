-- What reeltrace.plans.routing.relocation_plan returns.
WITH copies AS ${judged_copies},
targets AS (
    SELECT server_id, c.codec, allowed_dir
    FROM copies c JOIN routing_rules r ON r.codec = c.codec
    GROUP BY server_id, c.codec, rule_id, allowed_dir
    QUALIFY row_number() OVER (
        PARTITION BY server_id, c.codec
        ORDER BY count_if(contains(replace(lower(location_path), '/', '\'), replace(lower(allowed_dir), '/', '\'))) DESC, rule_id
    ) = 1
)
SELECT file_key, location_path, codec, size_bytes, allowed_dir AS target_dir,
       EXISTS (FROM copies o WHERE NOT o.misrouted AND o.file_key = c.file_key AND o.codec = c.codec
                                   AND o.location_class = c.location_class) AS already_placed
FROM copies c JOIN targets USING (server_id, codec)
WHERE misrouted
