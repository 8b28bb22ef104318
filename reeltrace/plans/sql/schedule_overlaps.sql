-- What reeltrace.plans.schedule.schedule_overlaps returns.
WITH bookings AS (
    SELECT *, epoch_us(planned_start)::HUGEINT AS starts, starts + printf('%.6f', duration_seconds).replace('.', '')::HUGEINT AS ends
    FROM ${current_tasks} WHERE duration_seconds > 0
)
SELECT a.task_key AS first_task, b.task_key AS second_task, server_id, channel_no, b.planned_start AS overlap_start,
       (least(a.ends, b.ends) - b.starts) / 1e6 AS overlap_seconds
FROM bookings a JOIN bookings b USING (server_id, channel_no)
WHERE (a.starts, a.task_key) < (b.starts, b.task_key) AND b.starts < a.ends
