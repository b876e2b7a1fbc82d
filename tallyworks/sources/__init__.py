"""Readers and writers for input tables, text and CSV files, partitioned directories and snapshots."""
