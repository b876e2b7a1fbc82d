"""Contingency tables and their percentages."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tallyworks.functions.columns import quoted_col

_SPECIAL_COLUMN_NAMES = {None: "(missing)", "": "(blank)"}


def pivot_sum(
    df: DataFrame,
    row_key: str,
    column_key: str,
    measure: str,
    values: Sequence[object] | None = None,
) -> DataFrame:
    """Pivot on ``column_key`` and sum ``measure``, returning one row per ``row_key`` in sorted order.

    If ``values`` is given, only matching rows are included and every value gets a column, even with no rows.
    Otherwise an extra pass collects the distinct values, which become columns in sorted order. Empty cells are null.
    """
    if values is None:
        values = _distinct_values(df, column_key)
    else:
        df = df.filter(col(column_key).isin(*values))
    pivoted = df.groupBy(row_key).pivot(column_key, list(values)).agg(F.sum(measure))
    return pivoted.toDF(*_pivot_column_names([row_key, *values])).orderBy(row_key)


def with_row_percentages(
    df: DataFrame, columns: Sequence[str], prefix: str, scale: int = 2
) -> DataFrame:
    """Add each column's rounded percentage of the row total over ``columns``, named ``prefix`` + its name.

    If any cell is null or the total is 0, all percentages in that row are null.
    """
    total = functools.reduce(operator.add, map(quoted_col, columns))
    percentages = {
        prefix + name: try_divide(quoted_col(name), total) * 100 for name in columns
    }
    return df.withColumns(
        {name: F.round(percentage, scale) for name, percentage in percentages.items()}
    )


def _distinct_values(df: DataFrame, column: str) -> list[object]:
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        row[0]
        for row in df.select(column).distinct().orderBy(column).take(max_values + 1)
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{column} has more values than spark.sql.pivotMaxValues ({max_values}) allows"
        )
    return values


def _pivot_column_names(values: Sequence[object]) -> list[str]:
    """Return column names that stay unique under Spark's case-insensitive resolution: ``CENTRO``, ``Centro (2)``."""
    names: dict[str, str] = {}
    for value in values:
        name = base_name = _SPECIAL_COLUMN_NAMES.get(value, str(value))
        suffix = 1
        while name.casefold() in names:
            suffix += 1
            name = f"{base_name} ({suffix})"
        names[name.casefold()] = name
    return list(names.values())
