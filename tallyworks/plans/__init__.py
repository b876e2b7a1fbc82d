"""Analysis queries.

Each module defines DataFrame transformations, followed by its named queries:
functions of ``(spark, data_dir)`` that apply them to the tables in a data directory.
"""
