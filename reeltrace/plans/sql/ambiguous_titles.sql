-- What reeltrace.plans.match_review.ambiguous_titles returns.
SELECT t.*, coalesce(recordings, 0) AS recordings
FROM (
    SELECT title_key, count(DISTINCT nullif(task_key, '')) AS tasks, count(DISTINCT server_id) AS servers,
           max(row_seq) AS winning_seq, min(duration_seconds) AS min_seconds, max(duration_seconds) AS max_seconds
    FROM ${keyed_tasks} WHERE title_key <> '' GROUP BY title_key HAVING tasks > 1
) t
LEFT JOIN (SELECT task_seq, count(*) AS recordings FROM ${matched_recordings} WHERE matched_by = 'title' GROUP BY ALL)
       ON task_seq = winning_seq
