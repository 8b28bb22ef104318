-- What reeltrace.jobs.changelog.dump_changelog returns. A column that a table lacks is null, and so never differs.
WITH records AS (
    SELECT 'result_files' AS table_name, * RENAME (file_id AS record_key) FROM result_files
    UNION ALL BY NAME SELECT 'result_locations' AS table_name, * RENAME (location_id AS record_key) FROM result_locations
    UNION ALL BY NAME SELECT 'capture_jobs' AS table_name, * RENAME (job_id AS record_key) FROM capture_jobs
    UNION ALL BY NAME SELECT 'planned_tasks' AS table_name, * RENAME (task_id AS record_key) FROM planned_tasks
),
normalised AS MATERIALIZED (
    SELECT * REPLACE (trim(lower(record_key), ${white_space}) AS record_key, trim(lower(file_id), ${white_space}) AS file_id,
                      trim(lower(job_id), ${white_space}) AS job_id)
    FROM records
),
held AS MATERIALIZED (
    SELECT table_name, server_id, dump_date, record_key, max(row_seq) AS row_seq
    FROM normalised WHERE record_key <> '' GROUP BY ALL
),
snapshots AS MATERIALIZED (
    SELECT *, lag(dump_date) OVER (PARTITION BY table_name, server_id ORDER BY dump_date) AS previous_date
    FROM (SELECT DISTINCT table_name, server_id, dump_date FROM normalised)
),
pairs AS MATERIALIZED (
    SELECT table_name, server_id, dump_date, record_key, previous_date, older.row_seq AS old_seq, newer.row_seq AS new_seq
    FROM (FROM snapshots JOIN held USING (table_name, server_id, dump_date)) newer
    FULL JOIN (
        FROM snapshots JOIN (SELECT * RENAME (dump_date AS previous_date) FROM held)
        USING (table_name, server_id, previous_date)
    ) older USING (table_name, server_id, dump_date, previous_date, record_key)
),
described AS MATERIALIZED (
    SELECT table_name, row_seq, list({'column_name': column_name, 'cell': cell} ORDER BY column_name) AS cells
    FROM (SELECT table_name, row_seq, COLUMNS(* EXCLUDE (table_name, row_seq, server_id, dump_date, record_key))::TEXT
          FROM normalised)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_seq))))
    GROUP BY ALL
),
compared AS (
    SELECT *, [newer[i].column_name FOR i IN generate_series(1, len(older))
               IF newer IS NOT NULL AND older[i].cell IS DISTINCT FROM newer[i].cell] AS changed
    FROM pairs
    LEFT JOIN (SELECT table_name, row_seq AS old_seq, cells AS older FROM described) USING (table_name, old_seq)
    LEFT JOIN (SELECT table_name, row_seq AS new_seq, cells AS newer FROM described) USING (table_name, new_seq)
)
SELECT table_name, server_id, dump_date, record_key, previous_date,
       CASE WHEN old_seq IS NULL THEN 'insert' WHEN new_seq IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       coalesce(changed, []) AS changed_columns, coalesce(new_seq, old_seq) AS row_seq
FROM compared WHERE old_seq IS NULL OR new_seq IS NULL OR len(changed) > 0
