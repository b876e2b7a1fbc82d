"""Helpers for referencing and evaluating columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks, as file headers can."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, no matter how many downstream filters and columns use it.

    Predicate pushdown inlines a regular column's expression into every pushed filter, which repeats
    expensive work such as regex matching. Generator output is never inlined.
    """
    return explode(array(expr))
