"""Streaming jobs.

Each job processes the files that have arrived since its last run, updates its tables in ``output``
and returns the resulting table. Checkpoints are stored in the same folder, so rerunning a job
with the same ``output`` resumes it. Late-arriving rows are never dropped.
"""
