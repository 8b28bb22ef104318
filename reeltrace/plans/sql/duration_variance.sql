-- What reeltrace.plans.schedule.duration_variance returns.
SELECT task_key, job_key, job_status, duration_seconds AS planned_seconds,
       if(hundredths < 0, hundredths + 8640000, hundredths) / 100 AS actual_seconds,
       if(duration_seconds > 0, actual_seconds / duration_seconds, NULL) AS recorded_share
FROM ${current_tasks}
JOIN (
    SELECT job_key, job_status,
           [try(code[1:2]::INT * 360000 + code[4:5]::INT * 6000 + code[7:8]::INT * 100 + code[10:11]::INT)
            FOR code IN [start_timecode, stop_timecode]] AS clock,
           clock[2] - clock[1] AS hundredths
    FROM ${current_jobs}
    WHERE start_timecode SIMILAR TO '\d\d([:;]\d\d){3}' AND stop_timecode SIMILAR TO '\d\d([:;]\d\d){3}'
) USING (job_key)
