"""Maintain a date-partitioned archive of parsed log lines by rolling up expired days and compacting small files.

The archive is a snapshot store, so each run commits its summaries, deletions and compacted files
atomically. ``Snapshot.superseded_paths`` lists the files that are no longer needed.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from tallyworks.functions.clock import format_date
from tallyworks.plans.weblog.parsing import FIELDS, FIELDS_SCHEMA
from tallyworks.sources.files import unsorted_writes
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import Table
from tallyworks.sources.workspace import materialize

TARGET_FILE_BYTES = 128 << 20

ARCHIVED_REQUESTS = Table("requests", f"line_id bigint, {FIELDS_SCHEMA}, date string")
DAY_SUMMARIES = Table(
    "day_summaries", "date string, requests bigint, hosts bigint, bytes bigint"
)


def archive_requests(requests_df: DataFrame, store_path: str) -> None:
    """Append timestamped requests to the archive without repartitioning. Each task writes one file per date."""
    snapshot = Snapshot(requests_df.sparkSession, store_path)
    _append_to_archive(
        snapshot,
        requests_df.select("line_id", *FIELDS, format_date("timestamp").alias("date")),
    )
    snapshot.publish()


def maintain_archive(
    spark: SparkSession,
    store_path: str,
    cutoff_date: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Replace partitions before ``cutoff_date`` (``yyyy-MM-dd``) with daily summaries and compact the rest.

    Returns each day's ``state``, request, host and byte totals, and file counts before and after. A partition
    is compacted only if it has at least twice its target file count, so a second run rewrites nothing.
    Late-arriving lines for an expired day are added to its summary, with their hosts counted as new.
    """
    snapshot = Snapshot(spark, store_path)
    before_df = materialize(_get_daily_file_stats(snapshot), "archive-files")
    file_stats = before_df.withColumn(
        "needed", ceil(col("size") / target_bytes)
    ).collect()
    expired_dates = [row.date for row in file_stats if row.date < cutoff_date]
    compaction_targets = {
        row.date: row.needed
        for row in file_stats
        if row.date >= cutoff_date and row.files >= 2 * row.needed
    }
    if expired_dates:
        summaries_df = snapshot.read(DAY_SUMMARIES).union(
            _summarize_by_day(snapshot.read(ARCHIVED_REQUESTS, expired_dates))
        )
        snapshot.replace(
            DAY_SUMMARIES,
            summaries_df.groupBy("date").sum().toDF(*summaries_df.columns),
        )
        snapshot.drop(ARCHIVED_REQUESTS, expired_dates)
    if compaction_targets:
        requests_df = snapshot.read(ARCHIVED_REQUESTS, compaction_targets)
        snapshot.drop(ARCHIVED_REQUESTS, compaction_targets)
        _append_to_archive(
            snapshot, _repartition_by_file_count(requests_df, compaction_targets)
        )
    if expired_dates or compaction_targets:
        snapshot.publish()

    metrics_df = snapshot.read(DAY_SUMMARIES).withColumn("state", lit("expired"))
    metrics_df = metrics_df.union(
        _summarize_by_day(snapshot.read(ARCHIVED_REQUESTS)).withColumn(
            "state", lit("kept")
        )
    )
    for name, stats_df in (
        ("files_before", before_df),
        ("files_after", _get_daily_file_stats(snapshot)),
    ):
        metrics_df = metrics_df.join(
            stats_df.select("date", col("files").alias(name)), "date", "left"
        ).fillna({name: 0})
    return metrics_df.select(
        "date", "state", "requests", "hosts", "bytes", "files_before", "files_after"
    )


def _append_to_archive(snapshot: Snapshot, df: DataFrame) -> None:
    with unsorted_writes(df.sparkSession):
        snapshot.append_partitions(ARCHIVED_REQUESTS, df, col("date"), gather=False)


def _repartition_by_file_count(
    df: DataFrame, files_per_day: dict[str, int]
) -> DataFrame:
    """Hash each day's rows into one partition per target file, so that no task writes two files at once."""
    dates = lit(list(files_per_day))
    file_counts = list(files_per_day.values())
    n_files = map_from_arrays(dates, lit(file_counts))[col("date")]
    end_offset = map_from_arrays(dates, lit(list(itertools.accumulate(file_counts))))[
        col("date")
    ]
    partition_id = end_offset - n_files + pmod(xxhash64(*df.columns), n_files)
    return df.repartitionById(sum(file_counts), partition_id.cast("int"))


def _summarize_by_day(requests_df: DataFrame) -> DataFrame:
    agg_exprs = (
        count("*").alias("requests"),
        count_distinct("host").alias("hosts"),
        F.sum("size").alias("bytes"),
    )
    return requests_df.groupBy("date").agg(*agg_exprs)


def _get_daily_file_stats(snapshot: Snapshot) -> DataFrame:
    requests_df = snapshot.read(ARCHIVED_REQUESTS)
    if not snapshot.partitions(ARCHIVED_REQUESTS):
        return requests_df.selectExpr("date", "0L AS files", "0L AS size")
    files_df = requests_df.select(
        "date", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy("date").agg(
        count("*").alias("files"), F.sum("file_size").alias("size")
    )
