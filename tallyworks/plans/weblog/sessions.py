"""Sessionization: group each host's requests into sessions using an inactivity timeout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    transform,
)

from tallyworks.functions.clock import (
    DAY,
    format_date,
    from_epoch_seconds,
    time_bucket,
    to_epoch_seconds,
)
from tallyworks.operators.grouping import sum_aggregates
from tallyworks.operators.ranking import with_running_totals
from tallyworks.operators.sequences import merge_intervals
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.plans.weblog.terms import VISIT_TIMEOUT
from tallyworks.sources.tables import ACCESS_LOG


def sessions(requests: DataFrame, timeout: int = VISIT_TIMEOUT) -> DataFrame:
    """Sessionize timestamped requests by host, splitting on gaps of more than ``timeout`` seconds."""
    single_request_sessions_df = requests.select(
        "host",
        col("timestamp").alias("session_start"),
        col("timestamp").alias("session_end"),
        lit(1).alias("requests"),
        col("size").alias("bytes"),
    )
    return merge_sessions(single_request_sessions_df, timeout)


def merge_sessions(sessions_df: DataFrame, timeout: int = VISIT_TIMEOUT) -> DataFrame:
    """Merge partial sessions from separate batches, as if all their requests had been sessionized together."""
    intervals_df = sessions_df.withColumns(
        {
            "start": to_epoch_seconds("session_start"),
            "end": to_epoch_seconds("session_end"),
        }
    )
    return merge_intervals(
        intervals_df, ["host"], timeout, ["requests", "bytes"]
    ).select(
        "host",
        from_epoch_seconds(col("start")).alias("session_start"),
        from_epoch_seconds(col("end")).alias("session_end"),
        "requests",
        "bytes",
    )


def peak_concurrency(sessions_df: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent sessions and the first second it was reached.

    A session is active from its first request through its last. A sweep line avoids pairwise comparisons:
    each session increments a running count at its start and decrements it one second after its end.
    """
    start = to_epoch_seconds("session_start")
    end = to_epoch_seconds("session_end")

    def make_event(epoch_second: Column, delta: int) -> Column:
        return struct(epoch_second.alias("second"), lit(delta).alias("change"))

    # A zero-delta event at midnight ensures each day counts sessions carried over from the previous day.
    midnight_events = transform(
        sequence(time_bucket(start, DAY), time_bucket(end, DAY)),
        lambda day: make_event(day * DAY, 0),
    )
    events_df = sessions_df.select(
        inline(
            concat(
                array(make_event(start, 1), make_event(end + 1, -1)), midnight_events
            )
        )
    )
    deltas_df = events_df.groupBy("second").agg(*sum_aggregates("change"))
    return (
        with_running_totals(deltas_df, ["second"], {"open": col("change")})
        .filter(col("open") > 0)
        .withColumn("time", from_epoch_seconds(col("second")))
        .groupBy(format_date("time").alias("date"))
        .agg(
            F.max("open").alias("peak_sessions"),
            min_by("time", struct(-col("open"), "time")).alias("peak_at"),
        )
    )


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's sessions, using a 30-minute inactivity timeout."""
    return sessions(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def log_peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent sessions per day, for capacity planning."""
    return peak_concurrency(log_sessions(spark, data_dir))
