"""Expressions for cleaning and casting strings. Invalid input returns null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

# Accepted format for each numeric type. A plain cast would also accept padding, control
# characters and literals such as "NaN".
NUMBER_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}


def to_number(text: Column, data_type: str = "int") -> Column:
    """Parse ``text`` as a number, returning null if it is malformed or does not fit ``data_type``."""
    return when(text.rlike(NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast ``text`` to the given Spark type, returning null for invalid values."""
    return (
        to_number(text, data_type)
        if data_type in NUMBER_PATTERNS
        else text.try_cast(data_type)
    )


def default_if_empty(text: Column, default: str) -> Column:
    """Replace empty strings with ``default``, preserving nulls."""
    return recode(text, {"": default})


def recode(value: Column, replacements: Mapping[object, object]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving all others unchanged."""
    result = value
    for old, new in replacements.items():
        result = when(value == old, new).otherwise(result)
    return result
