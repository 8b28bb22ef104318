-- What reeltrace.plans.kinship.linked_recordings returns.
WITH RECURSIVE recordings AS (FROM ${matched_recordings} WHERE file_key IS NOT NULL),
ties AS (
    SELECT file_key, 'task ' || task_seq AS tie FROM recordings WHERE task_seq IS NOT NULL
    UNION
    SELECT file_key, 'path ' || path_key FROM ${keyed_locations} SEMI JOIN recordings USING (file_key) WHERE path_key <> ''
),
spokes AS (SELECT file_key, min(file_key) OVER (PARTITION BY tie) AS hub FROM ties),
links(one, other) AS (SELECT file_key, hub FROM spokes UNION SELECT hub, file_key FROM spokes),
reached(file_key, origin) AS (
    SELECT file_key, file_key FROM recordings
    UNION
    SELECT other, origin FROM reached JOIN links ON one = file_key WHERE other > origin
)
SELECT file_key, min(origin) AS case_key, count(*) OVER (PARTITION BY min(origin)) AS case_size
FROM reached GROUP BY file_key
