-- What reeltrace.plans.fields.workflow_codec returns.
SELECT row_seq, workflow, codec FROM ${keyed_locations}
