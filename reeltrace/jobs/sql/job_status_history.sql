-- What reeltrace.jobs.upserts.job_status_history returns.
WITH sightings AS (
    SELECT *, row_number() OVER (PARTITION BY job_key ORDER BY dump_date, row_seq) AS place,
           row_number() OVER (PARTITION BY job_key, job_status ORDER BY dump_date, row_seq) AS place_in_status
    FROM ${keyed_jobs} WHERE job_key IS NOT NULL
)
SELECT job_key, (row_number() OVER job)::INTEGER AS version_no, job_status, min(dump_date) AS valid_from,
       lead(min(dump_date)) OVER job AS valid_to, count(*) AS sightings
FROM sightings
GROUP BY job_key, job_status, place - place_in_status
WINDOW job AS (PARTITION BY job_key ORDER BY min(place))
