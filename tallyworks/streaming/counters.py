"""Running counts over a stream of log lines. There is no watermark, so late data is always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    from_epoch_seconds,
    time_bucket,
    to_epoch_seconds,
)
from tallyworks.operators.grouping import sum_aggregates
from tallyworks.plans.weblog.parsing import (
    parse_strict,
    requests_with_status,
    timed_requests,
)
from tallyworks.plans.weblog.reports import (
    DAILY_404,
    HOSTS,
    aggregate_groups,
    rank_groups,
)
from tallyworks.plans.weblog.terms import is_not_found, status_in_class
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import Table
from tallyworks.streaming.backfill import backfill_log
from tallyworks.streaming.sinks import update_snapshot_per_batch

DAILY_ERRORS = Table("daily_404_errors", "date string, errors bigint")
TOP_HOSTS = Table("top_hosts", "host string, count bigint")
TRAFFIC_WINDOWS = Table(
    "traffic_windows",
    "window_start timestamp_ntz, window_end timestamp_ntz, "
    "requests bigint, errors_404 bigint, errors_5xx bigint, bytes bigint",
)


def track_daily_errors(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``daily_404_errors`` table. The state is one counter per day."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        snapshot.replace(
            DAILY_ERRORS, batch_df.withColumn("date", col("date").cast("string"))
        )

    daily_counts = aggregate_groups(requests_with_status(lines, 404), DAILY_404)
    return update_snapshot_per_batch(
        daily_counts, output_dir, process_batch, "complete", every
    )


def track_top_hosts(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``top_hosts`` table. The state is one exact counter per host.

    Counts only increase, so the new top hosts must be among the previous top hosts and those updated
    in this micro-batch. The other counters are not read.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        candidates_df = snapshot.read(TOP_HOSTS).unionByName(
            rank_groups(batch_df, HOSTS)
        )
        latest_counts = candidates_df.groupBy("host").agg(F.max("count").alias("count"))
        snapshot.replace(TOP_HOSTS, rank_groups(latest_counts, HOSTS))

    return update_snapshot_per_batch(
        aggregate_groups(parse_strict(lines), HOSTS),
        output_dir,
        process_batch,
        "update",
        every,
    )


def track_traffic_windows(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``traffic_windows`` table: traffic totals over one-hour windows sliding every 15 minutes.

    The state is one row per 15-minute bucket, so each line is counted once rather than in all four
    overlapping windows. Window totals are summed from the buckets.
    """
    bucket_counts = (
        timed_requests(lines)
        .groupBy(
            time_bucket(to_epoch_seconds("timestamp"), QUARTER_HOUR).alias("quarter")
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_not_found()).alias("errors_404"),
            count_if(status_in_class(5)).alias("errors_5xx"),
            F.sum("size").alias("bytes"),
        )
    )

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        bucket_start = from_epoch_seconds(col("quarter") * QUARTER_HOUR)
        windows_df = batch_df.groupBy(
            window(bucket_start, f"{HOUR} seconds", f"{QUARTER_HOUR} seconds")
        ).agg(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *sum_aggregates("requests", "errors_404", "errors_5xx", "bytes"),
        )
        snapshot.replace(TRAFFIC_WINDOWS, windows_df.drop("window"))

    return update_snapshot_per_batch(
        bucket_counts, output_dir, process_batch, "complete", every
    )


def stream_daily_404_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as a stream and return the final 404 error count for each day."""
    return Snapshot(spark, backfill_log(spark, data_dir, track_daily_errors)).read(
        DAILY_ERRORS
    )


def stream_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as a stream and return the final top 20 hosts by request count."""
    return rank_groups(
        Snapshot(spark, backfill_log(spark, data_dir, track_top_hosts)).read(TOP_HOSTS),
        HOSTS,
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding one-hour traffic windows after all lines have arrived."""
    return Snapshot(spark, backfill_log(spark, data_dir, track_traffic_windows)).read(
        TRAFFIC_WINDOWS
    )
