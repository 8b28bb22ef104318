-- Every copy, with whether a routing rule applies to it and whether all such rules reject it.
SELECT *, judged AND NOT allowed AS misrouted
FROM (
    SELECT c.*,
           EXISTS (FROM routing_rules r WHERE r.codec = c.codec) AS judged,
           EXISTS (FROM routing_rules r
                   WHERE r.codec = c.codec AND contains(replace(lower(c.location_path), '/', '\'),
                                                        replace(lower(r.allowed_dir), '/', '\'))) AS allowed
    FROM ${current_copies} c
)
