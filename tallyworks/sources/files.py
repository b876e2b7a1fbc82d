"""Readers and writers for text, CSV and Parquet, configured so that values round-trip."""

import secrets
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    decode,
    regexp_replace,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyworks.concurrency import run_concurrently
from tallyworks.sources.workspace import materialize

# RFC 4180 quoting: backslash and NUL are literal characters, and values are not trimmed.
_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Characters that are percent-encoded in partition directory names, in addition to control characters.
_RESERVED_IN_FOLDER_NAMES = "\"#%'*/:=?[\\]^{\x7f"

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the text files at ``path`` as one row per line, with columns ``file_name`` and ``value``.

    ``encoding`` may also be ``ISO-8859-1`` or ``US-ASCII``. Compressed files are decompressed automatically.
    """
    value = col("value")
    if encoding.upper() != "UTF-8":
        value = decode(value.cast("binary"), encoding)
    return spark.read.text(path).select("_metadata.file_name", value.alias("value"))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read the output of :func:`write_csv`, with columns in ``schema`` order.

    CSV does not distinguish empty strings from missing values: both are read as null.
    """
    df = spark.read.options(**_CSV_DIALECT).csv(path, schema=schema, header=header)
    return df.select(_column_names(schema))


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_parquet`, with columns in ``schema`` order.

    The explicit schema keeps partition values such as ``0`` as strings. Empty partition values are read as null.
    """
    return spark.read.schema(schema).parquet(path).select(_column_names(schema))


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``inbox`` or its subdirectories.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of whole files totalling about that size.
    """
    return _stream_reader(spark, batch_bytes).schema(schema).parquet(inbox)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files under ``path`` into the schema of the collector's log table.

    ``log_file`` is the full path, to distinguish files with the same name in different directories.
    ``line_id`` is null because text files have no line numbers.
    """
    return _to_log_schema(spark.read.text(path, recursiveFileLookup=True))


def read_log_stream(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_log_files`. See :func:`read_parquet_stream` for ``batch_bytes``."""
    return _to_log_schema(_stream_reader(spark, batch_bytes).text(inbox))


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    header: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Write CSV files. By default, fail without modifying ``path`` if it already exists."""
    _writer(rows, partition_by, mode).options(**_CSV_DIALECT).csv(path, header=header)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    gather: bool = True,
) -> None:
    """Write Parquet files. The ``overwrite`` mode replaces the entire directory.

    ``gather=False`` skips the rebalance shuffle, so every task writes one file to each partition it
    has rows for. This suits tables with few partitions.
    """
    _writer(rows, partition_by, mode, gather).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so each task keeps one file open per output partition.

    By default Spark buffers and sorts all of a task's rows before a partitioned write. In this context, only a
    task that exceeds the open file limit sorts its remaining rows. A limit already set on the session is kept.
    """
    is_unset = spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is None
    if is_unset:
        spark.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MAX_OPEN_FILES_SETTING)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite ``output_dir/NAME`` with each table as Parquet, and return DataFrames over the written files.

    ``partition_by`` maps the name of each partitioned table to its partition columns.
    """

    def write_table(name: str) -> tuple[str, DataFrame]:
        write_parquet(
            tables[name],
            f"{output_dir}/{name}",
            (partition_by or {}).get(name, ()),
            mode="overwrite",
        )
        return name, read_parquet(spark, f"{output_dir}/{name}", tables[name].schema)

    return dict(run_concurrently(spark, write_table, tables))


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], values: Iterable[str]
) -> None:
    """Overwrite the given top-level partitions of a Parquet table, leaving all others unchanged.

    Each partition in ``values`` is fully replaced by its matching ``rows``, even if there are none. Spark's
    dynamic partition overwrite cannot do this because it keeps subpartitions that receive no new rows. The
    new rows are materialized before any existing data is deleted; if interrupted, rerun the call.
    """
    partition_col, *subpartition_cols = partition_by
    values = sorted(set(values))
    if not all(values):
        raise ValueError("Only partitions with a non-empty name can be replaced")
    replacement_df = materialize(
        rows.filter(col(partition_col).isin(values)), "replacement"
    )

    def overwrite_partition(value: str) -> None:
        df = replacement_df.filter(col(partition_col) == value).drop(partition_col)
        write_parquet(
            df,
            f"{path}/{partition_col}={_escape_partition_value(value)}",
            subpartition_cols,
            mode="overwrite",
        )

    run_concurrently(rows.sparkSession, overwrite_partition, values)


def storage_footprint(df: DataFrame) -> DataFrame:
    """Return one row with the row, directory, data file and byte counts of a file-backed DataFrame."""
    by_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy(
        "file_path", "file_size"
    )
    return by_file.count().agg(
        zeroifnull(F.sum("count")).alias("n_rows"),
        count_distinct(regexp_replace("file_path", "/[^/]*$", "")).alias("n_folders"),
        count("*").alias("n_files"),
        zeroifnull(F.sum("file_size")).alias("n_bytes"),
    )


def _stream_reader(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    # By default, Spark silently skips files modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def _to_log_schema(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "CAST(NULL AS bigint) AS line_id", "_metadata.file_path AS log_file", "value"
    )


def _writer(
    rows: DataFrame, partition_by: Sequence[str], mode: str, gather: bool = True
) -> DataFrameWriter:
    if partition_by and gather:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    writer = (
        rows.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    if mode == "append":
        # With the default attempt ID, this write would also commit files left behind by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
    return writer


def _column_names(schema: StructType | str) -> list[str]:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).fieldNames()


def _escape_partition_value(value: str) -> str:
    return "".join(
        f"%{ord(c):02X}" if c < " " or c in _RESERVED_IN_FOLDER_NAMES else c
        for c in value
    )
