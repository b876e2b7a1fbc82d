"""Counts and sums per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_aggregates(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_by(
    df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, Column | str]
) -> DataFrame:
    """Group by ``keys`` and sum each measure into a column named by its key in ``measures``.

    Nulls are ignored; a group with only nulls sums to null.
    """
    return df.groupBy(*keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
