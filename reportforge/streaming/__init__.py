"""Structured Streaming versions of the running reports.

Each job reads a folder of appended files as a stream, keeps running state
per key in Spark's state store, and writes every micro-batch's changed keys
to a keyed result table through an idempotent batch sink
(:mod:`reportforge.streaming.sink`).  A stop and restart resumes from the
query's checkpoint: a batch that was committed is never re-counted, and a
batch that failed is re-run and overwrites its own partial output.
"""
