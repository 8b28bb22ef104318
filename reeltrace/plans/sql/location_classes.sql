-- What reeltrace.plans.fields.location_classes returns.
WITH quantities AS (SELECT row_seq, location_class, size_bytes, 0::DOUBLE AS duration_seconds FROM ${keyed_locations})
SELECT row_seq, location_class, size_bytes, size_label FROM ${labelled_quantities}
