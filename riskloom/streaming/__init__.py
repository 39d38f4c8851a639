"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and a directory for its output and checkpoint,
and returns the running query. Restarting with the same directory resumes from the checkpoint. All
sinks are idempotent, so replaying a micro-batch after a failure does not create duplicates.
"""
