"""Batch jobs that write their results to storage.

Each module defines a job that takes its input and an output directory, and ends with a named query: a
``(spark, data_dir)`` function that runs the job on a data directory and writes to a new scratch directory.
"""
