"""Structured Streaming jobs that incrementally update stored results as rows and archives arrive.

Dumps can arrive weeks late and out of order, so no job sets a watermark or drops a row, and first and last are defined
by ``row_seq`` rather than arrival order. Progress is checkpointed in ``output/checkpoint``. A job restarted on the same
output resumes from there, and reprocessing a micro-batch after a restart is idempotent.
"""
