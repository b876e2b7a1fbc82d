"""Column profiling for exploring unfamiliar tables."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from tallyworks.functions.columns import quoted_col
from tallyworks.sources.workspace import materialize

_STATS_TYPE = (
    "struct<position: int, column_name: string, data_type: string, "
    "n_null: bigint, n_values: bigint, min_value: string, max_value: string>"
)


def profile_columns(rows: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Return one row per column: its ``position``, name and type, null, non-null and distinct counts, min and max.

    Counts are exact. Min and max use the ordering of the column's type and are then cast to strings. The
    table is scanned twice, and only each column's distinct values are shuffled. Passing precomputed
    statistics as ``facts`` (the profile without distinct counts) saves one scan.
    """
    if facts is None:
        facts = rows.agg(_column_stats(rows)).select(inline("facts"))
    columns = [quoted_col(name) for name in rows.columns]
    values = (
        rows.select(posexplode(array(*(column.cast("string") for column in columns))))
        .dropna()
        .distinct()
    )
    distinct_counts = values.groupBy((col("pos") + 1).alias("position")).count()
    profile = facts.join(distinct_counts, "position", "left")
    count_cols = "n_null", "n_values", zeroifnull("count").alias("n_distinct")
    return profile.select(
        "position", "column_name", "data_type", *count_cols, "min_value", "max_value"
    )


def materialize_and_profile(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame that is expensive to compute, then run :func:`profile_columns` on it.

    Counts, min and max are observed during the write, so the materialized table is scanned only once.
    """
    # Spark counts a write task's metrics only once, even if the task is retried.
    observation = Observation()
    materialized = materialize(rows.observe(observation, _column_stats(rows)), purpose)
    stats = array(
        *(
            struct(*map(lit, column)).cast(_STATS_TYPE)
            for column in observation.get["facts"]
        )
    )
    return profile_columns(materialized, rows.sparkSession.tvf.inline(stats))


def _column_stats(rows: DataFrame) -> Column:
    """Build the ``facts`` aggregate, which holds each column's profile statistics except the distinct count."""
    columns = [quoted_col(name) for name in rows.columns]
    stats = (
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count_if(column.isNull()).alias("n_null"),
            count(column).alias("n_values"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
        )
        for position, (column, (name, data_type)) in enumerate(
            zip(columns, rows.dtypes), 1
        )
    )
    return array(*stats).alias("facts")
