"""Helpers for caching DataFrames and registering temporary views, without changing their rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def cached(rows: DataFrame, distribute_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block. It is unpersisted on exit but remains usable.

    ``distribute_by`` repartitions first, putting all rows of a key in one partition regardless of skew.
    """
    df = rows.repartition(*distribute_by) if distribute_by else rows
    df.cache()
    try:
        yield df
    finally:
        df.unpersist()


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name, then run the SQL query."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
