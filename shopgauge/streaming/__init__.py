"""Structured Streaming jobs that incrementally update versioned tables.

Each module has ``start``, which takes streaming DataFrames and an output folder, and ``read``,
which returns the current result. Results do not depend on arrival order, batch boundaries or
restarts: restarting with the same output folder resumes from the job's checkpoint.
"""
