"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory for its results and checkpoint, and
returns the started query. Restarting a job with the same directory resumes from the checkpoint.
Each module ends with named queries that replay a data directory through its jobs.
"""
