-- What a run on the caller's "cutoff" stores.
SELECT epoch((FROM cutoff))::BIGINT AS run_id, *
FROM ${report_before_cutoff}
WHERE EXISTS (FROM result_locations WHERE dump_date < (FROM cutoff))
