"""Skew-safe joins of group totals back to the rows of each group.

A window or a plain shuffle join sends a whole group to one task. Adaptive query execution does not
split that task either, because it does not detect skew in a join whose input is an aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

# A key with more rows than this is split across several salt buckets.
ROWS_PER_PIECE = 10_000
MAX_SALT_BUCKETS = 16_384
# Caps the broadcast of skewed keys. Any other key holds under 1/2,000 of the rows and is joined unsalted.
MAX_SPLIT_KEYS = 2_000


def subtotals_by(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per key with its row count and the sum of each measure, aliased to the measure's name.

    The result can be rolled up to any subset of the keys, so several aggregations can share one scan.
    """
    return _aggregate_groups(
        rows, keys, {measure: F.sum(measure) for measure in measures}
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Add the named group aggregates to every row. Null keys are grouped like any other value.

    Equivalent to a window over the whole group. If all totals are plain sums, they can be rolled up
    from ``subtotals``, the result of :func:`subtotals_by` for these rows and at least these keys.
    """
    summary = _aggregate_groups(rows, keys, totals, subtotals)
    return salted_join(
        rows, summary, keys, "_rows", broadcast=_fits_broadcast(subtotals)
    )


def join_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    on: Sequence[str] | None = None,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Inner-join the rows to their aggregates per ``keys``; rows with a null join key are dropped.

    If ``on`` names only some of the keys, a row is repeated for each matching group, and the
    group's other keys are added as ``KEY_group``. See :func:`with_group_totals` for ``subtotals``.
    """
    on = list(on or keys)
    other_keys = [key for key in keys if key not in on]
    rows = rows.dropna(subset=on)
    summary = _aggregate_groups(
        rows, keys, totals, None if subtotals is None else subtotals.dropna(subset=on)
    )
    if other_keys:
        summary = summary.withColumn(
            "_rows", F.sum("_rows").over(Window.partitionBy(*on))
        )
        summary = summary.withColumnsRenamed(
            {key: f"{key}_group" for key in other_keys}
        )
    return salted_join(rows, summary, on, "_rows", broadcast=_fits_broadcast(subtotals))


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    count_col: str,
    broadcast: bool = False,
) -> DataFrame:
    """Perform a null-safe, salted inner join of ``rows`` to ``summary``.

    The summary's ``count_col`` holds each key's row count, which sets its number of salt buckets, and is
    dropped from the result. Use ``broadcast`` for a summary known to be small, to skip the shuffle and salting.
    """
    # Unlike bare columns, structs compare equal when the same fields are null, making the join null-safe.
    key = struct(*on).alias("_key")
    required_buckets = least(
        ceil(col(count_col) / ROWS_PER_PIECE), lit(MAX_SALT_BUCKETS)
    )
    value_cols = [name for name in summary.columns if name not in (*on, count_col)]
    if broadcast:
        return (
            rows.select("*", key)
            .join(F.broadcast(summary.select(key, *value_cols)), "_key")
            .drop("_key")
        )

    # Ordering by every column lets both consumers of the summary share one scan and one shuffle.
    largest = (
        summary.filter(required_buckets > 1)
        .orderBy(desc(count_col), *on, *value_cols)
        .limit(MAX_SPLIT_KEYS)
    )
    skewed_keys = F.broadcast(
        largest.select(key, required_buckets.alias("_pieces")).distinct()
    )
    n_buckets = coalesce("_pieces", lit(1))

    # Salt by input partition rather than by content, so that duplicate rows are spread out too.
    salted_rows = rows.select("*", key).join(skewed_keys, "_key", "left")
    salted_rows = salted_rows.withColumn("_piece", spark_partition_id() % n_buckets)
    salts = explode(sequence(lit(0), least(required_buckets, n_buckets) - 1)).alias(
        "_piece"
    )
    salted_summary = (
        summary.select("*", key)
        .join(skewed_keys, "_key", "left")
        .select("_key", salts, *value_cols)
    )
    return salted_rows.join(salted_summary, ["_key", "_piece"]).drop(
        "_key", "_piece", "_pieces"
    )


def _fits_broadcast(subtotals: DataFrame | None) -> bool:
    """Return whether the subtotals, and therefore any rollup of them, fit the session's broadcast threshold.

    Spark overestimates the size of a salted summary and would only find it small after shuffling all rows.
    """
    if subtotals is None:
        return False
    size_bytes = subtotals._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= subtotals.sparkSession._jconf.autoBroadcastJoinThreshold()


def _aggregate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    subtotals: DataFrame | None = None,
) -> DataFrame:
    aggregates = [total.alias(name) for name, total in totals.items()]
    source, n_rows = (
        (rows, count("*")) if subtotals is None else (subtotals, F.sum("_rows"))
    )
    return source.groupBy(*keys).agg(*aggregates, n_rows.alias("_rows"))
