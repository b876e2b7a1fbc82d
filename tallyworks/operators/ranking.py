"""Top-k, ranking and running totals that never sort a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyworks.operators.grouping import sum_aggregates
from tallyworks.sources.workspace import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int | None) -> DataFrame:
    """Sort by ``order_by`` and return the first ``k`` rows, or all rows if ``k`` is None."""
    ordered = df.orderBy(*order_by)
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``position``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so each task
    emits at most ``k`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total as ``NAME`` and its overall total as ``NAME_overall``.

    A running total of the constant 1 gives the row number. Measures must be non-null and ``order_by``
    must have no ties. Totals restart for each value of the ``within`` columns.

    The table is split into range partitions of similar size that are summed in parallel. Only one
    subtotal row per partition is processed sequentially, to compute each partition's starting offset.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumns(
        {"_slice": struct(*within, spark_partition_id().alias("number")), **measures}
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(partitioned, "slices")

    group_window = Window.partitionBy(*(col("_slice")[key] for key in within))
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_slice").agg(*sum_aggregates(*measures))
    offsets = subtotals.select(
        "_slice",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures),
    )

    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, "_slice")
        .withColumns(
            {
                name: col(f"_before_{name}") + F.sum(name).over(running_window)
                for name in measures
            }
        )
        .drop("_slice", *(f"_before_{name}" for name in measures))
    )
