-- What reeltrace.plans.fields.planned_durations returns.
WITH quantities AS (SELECT row_seq, duration_seconds, 0::DOUBLE AS size_bytes FROM ${keyed_tasks})
SELECT row_seq, duration_seconds, duration_label FROM ${labelled_quantities}
