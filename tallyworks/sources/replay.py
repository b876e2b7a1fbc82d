"""Replay archived tables in their original ingestion format.

The collector archives raw lines as Parquet tables, while the file and streaming jobs read directories. A
backfill restores those directories first, without modifying, adding or dropping any rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.sources import folders
from tallyworks.sources.files import unsorted_writes, read_parquet_stream
from tallyworks.sources.workspace import new_scratch_path

# monotonically_increasing_id stores the row number within each task in the lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_BYTE_ORDER_MARK = "\ufeff"


def restore_text_files(lines: DataFrame, header: str | None = None) -> str:
    """Write each row's ``value`` as a line of text, one file per task, and return the output directory.

    If ``header`` is given, every file starts with it, and a header-only file is written even for empty input.
    """
    spark = lines.sparkSession
    is_first_line = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    if header is None:
        # Readers strip a file's leading byte order mark, so add a second one if the first line has its own.
        prefix = when(col("value").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK)
    else:
        prefix = lit(f"{header}\n")
    text_df = lines.select(concat_ws("", when(is_first_line, prefix), "value"))
    if header is not None:
        text_df = text_df.union(spark.range(1, numPartitions=1).select(lit(header)))
    output_dir = new_scratch_path(spark, "restored")
    text_df.write.option("maxRecordsPerFile", 0).text(output_dir)
    return output_dir


def range_batch_id(df: DataFrame, column_name: str, num_batches: int) -> Column:
    """Return a zero-based batch ID that splits a column's distinct values into ranges of similar size."""
    partitioned_df = (
        df.select(column_name).distinct().repartitionByRange(num_batches, column_name)
    )
    bounds_df = (
        partitioned_df.withColumn("run", spark_partition_id())
        .groupBy("run")
        .agg(F.min(column_name))
    )
    lower_bounds = [bound for _, bound in sorted(bounds_df.collect())]
    return sum(
        ((col(column_name) >= bound).cast("int") for bound in lower_bounds[1:]), lit(0)
    )


def replay_as_stream(
    df: DataFrame,
    batch_id: Column,
    job: Callable[[DataFrame, str], StreamingQuery],
    output_dir: str,
) -> None:
    """Replay ``df`` through a streaming job as incoming files, in ``batch_id`` order.

    ``job(stream_df, output_dir)`` starts the query. As with scheduled runs, it processes one batch,
    stops, and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    root = new_scratch_path(spark, "replay")
    staging_dir = f"{root}/waiting"
    inbox = f"{root}/inbox"
    # Small row groups let many tasks read a batch in parallel even if it has only a few files.
    writer = df.withColumn("batch", batch_id).write.option("parquet.block.size", 2**21)
    with unsorted_writes(spark):
        writer.partitionBy("batch").parquet(staging_dir)
    folders.create(spark, inbox)
    stream_df = read_parquet_stream(spark, inbox, df.schema)
    for batch_number in sorted(
        int(name.removeprefix("batch="))
        for name in folders.children(spark, staging_dir)
    ):
        folders.move(
            spark, f"{staging_dir}/batch={batch_number}", f"{inbox}/{batch_number}"
        )
        job(stream_df, output_dir).awaitTermination()
