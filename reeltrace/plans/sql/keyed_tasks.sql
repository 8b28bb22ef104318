-- Every task row with its keys and its planned seconds.
SELECT * EXCLUDE (pieces, parts, numbers, total),
       trim(lower(task_id), ${white_space}) AS task_key,
       trim(lower(job_id), ${white_space}) AS job_key,
       coalesce(trim(lower(title).replace('.mp4', '').replace('.mxf', '').replace('.mov', '')
                     .replace('.avi', '').replace('.riptmp', ''), ${white_space}), '') AS title_key,
       CASE WHEN len(parts) = 4 AND abs(total) < 8.64e13 THEN printf('%.6f', total)::DOUBLE ELSE 0 END AS duration_seconds
FROM (
    SELECT *,
           regexp_split_to_array(duration_tc, '[:;]') AS pieces,
           CASE WHEN len(pieces) = 3 THEN (pieces[:2] || string_split(pieces[3], '.') || ['0'])[:4] ELSE pieces END AS parts,
           [try_cast(regexp_extract(part, '^[\t-\r\x1c-\x1f\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)'
                                          || '[\t-\r\x1c-\x1f\x85\pZ]*$', 1) AS DOUBLE) FOR part IN parts] AS numbers,
           numbers[1] * 3600 + numbers[2] * 60 + numbers[3] + numbers[4] / 100 AS total
    FROM planned_tasks
)
