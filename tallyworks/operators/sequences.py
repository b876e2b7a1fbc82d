"""Operators on time-ordered events, designed for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    last,
    max_by,
    sequence,
    struct,
)

from tallyworks.functions.clock import time_bucket
from tallyworks.operators.grouping import sum_aggregates


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add ``previous`` and ``next``: the lag and lead of the ``order_by`` columns within each key, as structs.

    Those columns must be unique within a key. ``block`` splits the ordering into contiguous ranges, such
    as minutes, that are processed in parallel. Only the first and last row of each block are then
    shuffled to one task per key, to find their neighbours in other blocks.
    """
    block_window = Window.partitionBy(*keys, block).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    lag = F.lag(struct(*order_by))
    lead = F.lead(struct(*order_by))

    windowed = df.withColumns(
        {"previous": lag.over(block_window), "next": lead.over(block_window)}
    )
    is_boundary = col("previous").isNull() | col("next").isNull()
    boundary_rows = windowed.filter(is_boundary).withColumns(
        {
            "previous": coalesce("previous", lag.over(key_window)),
            "next": coalesce("next", lead.over(key_window)),
        }
    )
    return windowed.filter(~is_boundary).unionByName(boundary_rows)


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    column: str,
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the key's last non-null value. Keys must not be null.

    As in :func:`with_lag_and_lead`, blocks are processed in parallel. Only one row per block is processed
    sequentially, to find the value carried into each block.
    """
    df = df.withColumn("_block", block)
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    filled = df.withColumn(column, last(column, ignorenulls=True).over(running_window))
    carried_values = (
        filled.groupBy(*keys, "_block")
        .agg(max_by(column, struct(*order_by)).alias("_closing"))
        .select(
            *keys,
            "_block",
            last("_closing", ignorenulls=True).over(preceding_window).alias("_carried")
        )
    )
    return (
        filled.join(carried_values, [*keys, "_block"])
        .withColumn(column, coalesce(column, "_carried"))
        .drop("_block", "_carried")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, measures: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing their measures.

    An interval runs from ``start`` to ``end``, in seconds; a single event has length 0. Intervals that
    start in the same bucket of ``max_gap + 1`` seconds always merge, so they are pre-aggregated before
    the shuffle. That leaves one row per key and bucket, however many events the key has.
    """
    aggregates = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *sum_aggregates(*measures),
    ]
    buckets = intervals.groupBy(*keys, time_bucket(col("start"), max_gap + 1)).agg(
        *aggregates
    )

    key_window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = count_if("_after_gap").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("_after_gap", col("start") - previous_max_end > max_gap)
        .withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )


def rolling_counts(
    events: DataFrame, keys: Sequence[str], second: Column, window_seconds: int
) -> DataFrame:
    """For each key and ``second`` with an event, return the event ``count`` over the trailing ``window_seconds``.

    Events are pre-aggregated per second, then split into time blocks that are summed in parallel.
    The last seconds of each block are replicated into the next block, whose first windows include them.
    """
    per_second = events.groupBy(*keys, second.alias("second")).count()
    block_seconds = 60 * window_seconds
    event_block = time_bucket(col("second"), block_seconds)
    last_affected_block = time_bucket(
        col("second") + (window_seconds - 1), block_seconds
    )
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        per_second.withColumn(
            "_block", explode(sequence(event_block, last_affected_block))
        )
        .withColumn("count", F.sum("count").over(trailing_window))
        .filter(col("_block") == event_block)
        .drop("_block")
    )
