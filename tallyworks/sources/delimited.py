"""Read delimited text from external suppliers, one record per line, without truncating or dropping malformed lines.

Lines are parsed and cast here because Spark's CSV reader maps columns by position, fails on very wide
lines, parses ``1d`` and non-ASCII digits as numbers, and skips lines containing only control characters.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat,
    get,
    getbit,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tallyworks.functions.columns import quoted_col, evaluate_once
from tallyworks.functions.text import NUMBER_PATTERNS, try_cast_text, to_number
from tallyworks.sources.files import read_lines
from tallyworks.sources.workspace import materialize

# Candidate types for schema inference, in order of preference.
INFERRED_TYPES = (
    "int",
    "bigint",
    "double",
    "boolean",
    "date",
    "timestamp_ntz",
    "string",
)
# If an input has more distinct headers than this, its files are assumed to have no header line.
MAX_LAYOUTS = 1_000

IS_RAGGED = "is_ragged"

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


class UnusableHeaderError(ValueError):
    """Raised when a required column is missing or duplicated in a file's header."""


@dataclass(frozen=True)
class Dialect:
    """A supplier's file format. Empty fields are read as ``empty_value`` if quoted and as null otherwise."""

    sep: str = ";"
    quote: str = '"'
    empty_value: str = "0"
    encoding: str = "UTF-8"

    def split(self, line: str) -> Column:
        """Split the ``line`` column into an array of raw fields, ignoring separators inside quotes."""
        sep, quote = (f"\\x{{{ord(char):x}}}" for char in (self.sep, self.quote))
        field_pattern = f"{sep}((?:{quote}[^{quote}]*+{quote})*+[^{sep}]*+)"
        return regexp_extract_all(concat(lit(self.sep), line), lit(field_pattern), 1)

    def unquote(self, field: Column) -> Column:
        """Strip the enclosing quotes from a raw field and unescape doubled quotes inside them."""
        inner = replace(
            substring(field, 2, length(field) - 2), lit(2 * self.quote), lit(self.quote)
        )
        return (
            when(field == 2 * self.quote, self.empty_value)
            .when(
                field.startswith(self.quote)
                & field.endswith(self.quote)
                & (field != self.quote),
                inner,
            )
            .when(field != "", field)
        )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read delimited files with header lines into a typed DataFrame. Column order may differ between files.

    If ``schema`` is given, only its columns are read. Otherwise all columns are read and their types
    are inferred with :func:`infer_types`, which costs an extra pass over the files.
    """
    if schema is None:
        fields_df = read_fields(spark, path, dialect)
        return cast_columns(fields_df, infer_type_mapping(fields_df))
    types = parse_schema_types(schema)
    return cast_columns(
        read_fields(spark, path, dialect, list(types)).select(*map(quoted_col, types)),
        types,
    )


def read_fields(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    required: Sequence[str] = (),
) -> DataFrame:
    """Return the fields parsed by :func:`read_records` as top-level string columns."""
    return read_records(spark, path, dialect, required).select("fields.*")


def read_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    required: Sequence[str] = (),
) -> DataFrame:
    """Return ``file_name``, ``value``, a ``fields`` struct of strings and ``is_ragged`` for each data line.

    Columns are resolved against each file's own header, ignoring case and quotes. The ``required``
    columns come first; the others follow and are null for files that lack them. If a required column is
    missing or duplicated in a header, :class:`UnusableHeaderError` is raised eagerly, before any row is read.
    """
    lines = read_lines(spark, path, dialect.encoding).select(
        "*", "_metadata.file_path", "_metadata.file_block_start"
    )
    first_line = min_by("value", "line").alias("header")
    first_blocks = lines.filter((col("file_block_start") == 0) & _is_non_blank())
    headers = (
        first_blocks.withColumn("line", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(first_line)
    )
    headers = materialize(headers, "headers")
    layouts = {
        layout.header: _column_names(layout, required)
        for layout in _collect_header_layouts(headers, dialect)
    }
    names = {name.lower(): name for name in required}
    for name in (name for layout in layouts.values() for name in layout):
        names.setdefault(name.lower(), name)
    if not names:
        raise ValueError(f"No header line in {path}")

    def bind_columns(layout: list[str]) -> Column:
        indices = {name.lower(): index for index, name in enumerate(layout)}
        return struct(
            lit([indices.get(key, -1) for key in names]).alias("places"),
            lit(len(layout)).alias("width"),
        )

    bindings = map_from_arrays(
        lit(["", *layouts]),
        array(bind_columns([]), *map(bind_columns, layouts.values())),
    )
    joined_df = lines.join(
        headers.withColumn("_binding", bindings[col("header")]), "file_path"
    )
    split_df = filter_data_lines(joined_df, col("header")).withColumn(
        "_fields", evaluate_once(dialect.split("value"))
    )
    values = (
        get("_fields", col("_binding.places")[index]) for index in range(len(names))
    )
    fields = struct(
        *(
            dialect.unquote(value).alias(name)
            for value, name in zip(values, names.values())
        )
    )
    is_ragged = size("_fields") != col("_binding.width")
    return split_df.select(
        "file_name", "value", fields.alias("fields"), is_ragged.alias(IS_RAGGED)
    )


def filter_data_lines(lines: DataFrame, header: Column | str) -> DataFrame:
    """Filter out blank lines and header lines, wherever they appear in a file."""
    return lines.filter(_is_non_blank() & (col("value") != header))


def split_fields(
    lines: DataFrame, names: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Split ``value`` and add one string column per name, matched by position.

    Missing trailing fields are null and extra fields are ignored; both cases set ``is_ragged``.
    """
    split_df = lines.withColumn("_fields", evaluate_once(dialect.split("value")))
    fields = {
        name: dialect.unquote(get("_fields", index)) for index, name in enumerate(names)
    }
    return split_df.withColumns(
        fields | {IS_RAGGED: size("_fields") != len(names)}
    ).drop("_fields")


def parse_schema_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema into a mapping of column name to type."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def infer_type_mapping(
    df: DataFrame, candidate_types: Sequence[str] = INFERRED_TYPES
) -> dict[str, str]:
    """Collect the result of :func:`infer_types` as a mapping of column name to type."""
    return (
        {
            row.column_name: row.data_type
            for row in infer_types(df, candidate_types).collect()
        }
        if df.columns
        else {}
    )


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast string columns to ``types``. Invalid values become null without affecting the rest of the row."""
    return df.withColumns(
        {name: try_cast_text(quoted_col(name), dtype) for name, dtype in types.items()}
    )


def infer_types(
    df: DataFrame, candidate_types: Sequence[str] = INFERRED_TYPES
) -> DataFrame:
    """Return ``position``, ``column_name`` and ``data_type`` for each string column, inferred from all its values.

    Picks the first of ``candidate_types`` compatible with every non-null value, falling back to ``string``
    if none matches or there are no values. Dates must be ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss``,
    and booleans ``true`` or ``false`` (case-insensitive).
    """

    def build_mask(*types: str) -> int:
        return sum(
            1 << index
            for index, dtype in enumerate(candidate_types)
            if dtype in (*types, "string")
        )

    def matches(dtype: str, pattern: str, *lengths: int) -> Column:
        # Regex matching is expensive, so only run it for candidate types and on values of the expected length.
        has_valid_length = octet_length(text).isin(*lengths) if lengths else lit(True)
        return (
            has_valid_length & text.rlike(pattern)
            if dtype in candidate_types
            else lit(False)
        )

    text = col("text")
    integer_value = col("whole_number")
    is_valid_ts = text.try_cast("timestamp_ntz").isNotNull()
    type_mask = (
        when(
            integer_value.between(-(2**31), 2**31 - 1),
            build_mask("int", "bigint", "double"),
        )
        .when(integer_value.isNotNull(), build_mask("bigint", "double"))
        .when(matches("boolean", r"\A(?i:true|false)\z", 4, 5), build_mask("boolean"))
        .when(
            matches("date", rf"{_DATE_PATTERN}\z", 10) & is_valid_ts, build_mask("date")
        )
        .when(
            matches("timestamp_ntz", rf"{_DATE_PATTERN} \d\d:\d\d:\d\d\z", 19)
            & is_valid_ts,
            build_mask("timestamp_ntz"),
        )
        .when(matches("double", NUMBER_PATTERNS["double"]), build_mask("double"))
        .when(text.isNotNull(), build_mask())
    )
    # Add an all-null row so every column appears in the result even if the input is empty.
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["NULL"] * len(df.columns)
    )
    values_df = df.union(null_row_df).select(
        posexplode(array("*")).alias("index", "text")
    )
    valid_types = (
        when(getbit("fitting", lit(bit)) == 1, dtype)
        for bit, dtype in enumerate(candidate_types)
    )
    return (
        values_df.withColumn("whole_number", to_number(text, "bigint"))
        .groupBy("index")
        .agg(bit_and(type_mask).alias("fitting"))
        .select(
            (col("index") + 1).alias("position"),
            get(lit(df.columns), "index").alias("column_name"),
            coalesce(*valid_types, lit("string")).alias("data_type"),
        )
    )


def _collect_header_layouts(headers: DataFrame, dialect: Dialect) -> list[Row]:
    """Collect each distinct ``header`` with its column ``names`` and the first file path that uses it."""
    layouts = headers.groupBy("header").agg(F.min("file_path").alias("file_path"))
    layouts = layouts.withColumn(
        "names", transform(dialect.split("header"), lambda name: dialect.unquote(name))
    )
    layout_rows = layouts.orderBy("file_path").limit(MAX_LAYOUTS + 1).collect()
    if len(layout_rows) > MAX_LAYOUTS:
        raise UnusableHeaderError(
            f"The files have over {MAX_LAYOUTS} different first lines"
        )
    return layout_rows


def _column_names(layout: Row, required: Sequence[str]) -> list[str]:
    """Validate a header and return its column names, suffixing empty or duplicate names with their position."""
    names = [name or "" for name in layout.names]
    name_counts = Counter(name.lower() for name in names)
    if invalid_names := [name for name in required if name_counts[name.lower()] != 1]:
        raise UnusableHeaderError(
            f"The header of {layout.file_path} lacks or repeats {', '.join(invalid_names)}"
        )
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name}_{pos}"
        for pos, name in enumerate(names, 1)
    ]


def _is_non_blank() -> Column:
    return trim("value") != ""
