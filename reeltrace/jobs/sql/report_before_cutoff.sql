-- The report over the dumps taken before the one date in the caller's "cutoff".
WITH result_files AS (FROM main.result_files WHERE dump_date < (FROM cutoff)),
     result_locations AS (FROM main.result_locations WHERE dump_date < (FROM cutoff)),
     capture_jobs AS (FROM main.capture_jobs WHERE dump_date < (FROM cutoff)),
     planned_tasks AS (FROM main.planned_tasks WHERE dump_date < (FROM cutoff))
FROM ${recording_audit}
