"""Alerts on spikes in the HTTP error rate.

Alerts are final and need low latency, so unlike the counters, this job does not wait for late
data. This keeps its state bounded however long it runs: one row per open or recent minute.

Spark's watermark tracks the maximum event time, so one bad timestamp would suppress all alerts. This job uses a
custom watermark that advances to a minute only once enough traffic confirms it. Processing time is not used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.clock import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    from_epoch_seconds,
    time_bucket,
    to_epoch_seconds,
)
from tallyworks.operators.grouping import sum_aggregates
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.plans.weblog.terms import is_error
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import Table
from tallyworks.streaming.backfill import backfill_log
from tallyworks.streaming.sinks import update_snapshot_per_batch

ERROR_ALERTS = Table(
    "error_alerts",
    "window_start timestamp_ntz, window_end timestamp_ntz, requests bigint, errors bigint, "
    "error_share double, recent_share double, z_score double",
)
_MINUTE_COUNTS = Table("minutes", "second bigint, requests bigint, errors bigint")
_EVALUATED_UNTIL = "judged_until"
_MIN_EPOCH_SECOND = -(2**62)


@dataclass(frozen=True)
class AlertRule:
    """Thresholds for flagging a 15-minute window against a baseline of the preceding ``recent_quarters`` windows.

    A spike needs at least ``min_errors`` errors, ``min_ratio`` times the baseline error rate, and a
    z-score of ``min_z_score``, which guards against false positives when traffic is low. A window is
    evaluated once the watermark is ``patience`` seconds past its end. The watermark advances to a minute
    when the hour starting there has at least ``witnesses`` requests, and the traffic within an hour on
    either side is at least ``min_level`` times its request-weighted average.
    """

    recent_quarters: int = 8
    min_errors: int = 5
    min_ratio: float = 2.0
    min_z_score: float = 4.5
    patience: int = 5 * MINUTE
    witnesses: int = 10
    min_level: float = 0.2


def detect_error_spikes(lines: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return the 15-minute windows of a complete log whose error rate (statuses 400 to 599) triggers ``rule``."""
    return _detect_spikes(_sum_by_minute(_to_request_counts(lines)), rule)


def raise_error_alerts(
    lines: DataFrame,
    output_dir: str,
    every: str | None = None,
    rule: AlertRule = AlertRule(),
) -> StreamingQuery:
    """Append each spike (see :func:`detect_error_spikes`) exactly once to the snapshot table ``error_alerts``."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        prev_cutoff = snapshot.properties.get(_EVALUATED_UNTIL, _MIN_EPOCH_SECOND)
        history_df = snapshot.read(_MINUTE_COUNTS).filter(
            col("second") >= prev_cutoff - rule.recent_quarters * QUARTER_HOUR
        )
        on_time_df = _to_request_counts(batch_df).filter(col("second") >= prev_cutoff)
        snapshot.replace(_MINUTE_COUNTS, _sum_by_minute(history_df.union(on_time_df)))
        watermark = _event_time_watermark(snapshot.read(_MINUTE_COUNTS), rule)
        cutoff = (
            prev_cutoff
            if watermark is None
            else (watermark - rule.patience) // QUARTER_HOUR * QUARTER_HOUR
        )
        if cutoff > prev_cutoff:
            is_newly_closed = to_epoch_seconds("window_end").between(
                prev_cutoff + 1, cutoff
            )
            snapshot.append(
                ERROR_ALERTS,
                _detect_spikes(snapshot.read(_MINUTE_COUNTS), rule).filter(
                    is_newly_closed
                ),
            )
            snapshot.merge_appends(ERROR_ALERTS)
            snapshot.properties[_EVALUATED_UNTIL] = cutoff

    return update_snapshot_per_batch(lines, output_dir, process_batch, every=every)


def _to_request_counts(lines: DataFrame) -> DataFrame:
    """Map each timestamped request to request and error counts for the minute starting at epoch ``second``."""
    minute = time_bucket(to_epoch_seconds("timestamp"), MINUTE) * MINUTE
    return (
        timed_requests(lines)
        .select(minute, lit(1), is_error().cast("int"))
        .toDF("second", "requests", "errors")
    )


def _sum_by_minute(counts: DataFrame) -> DataFrame:
    return counts.groupBy("second").agg(*sum_aggregates("requests", "errors"))


def _event_time_watermark(minute_counts: DataFrame, rule: AlertRule) -> int | None:
    """Return the start of the latest minute with enough traffic. The global window holds only one row per minute."""
    time_window = Window.orderBy("second")
    traffic_df = minute_counts.withColumns(
        {
            "after": F.sum("requests").over(time_window.rangeBetween(0, HOUR)),
            "around": F.sum("requests")
            .over(time_window.rangeBetween(-HOUR, HOUR))
            .cast("double"),
        }
    )
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    avg_traffic = F.sum(col("around") * col("requests")).over(full_window) / F.sum(
        "requests"
    ).over(full_window)
    has_enough_traffic = (col("after") >= rule.witnesses) & (
        col("around") >= rule.min_level * col("usual")
    )
    return (
        traffic_df.withColumn("usual", avg_traffic)
        .filter(has_enough_traffic)
        .agg(F.max("second"))
        .first()[0]
    )


def _detect_spikes(minute_counts: DataFrame, rule: AlertRule) -> DataFrame:
    bucket_counts = minute_counts.groupBy(
        time_bucket(col("second"), QUARTER_HOUR).alias("quarter")
    ).agg(*sum_aggregates("requests", "errors"))
    baseline_window = Window.orderBy("quarter").rangeBetween(-rule.recent_quarters, -1)
    requests = col("requests")
    errors = col("errors")
    baseline_requests = F.sum("requests").over(baseline_window)
    baseline_errors = F.sum("errors").over(baseline_window)
    error_rate = errors / requests
    baseline_rate = baseline_errors / baseline_requests
    pooled_rate = (errors + baseline_errors) / (requests + baseline_requests)
    variance = pooled_rate * (1 - pooled_rate) * (1 / requests + 1 / baseline_requests)
    scored_df = bucket_counts.select(
        from_epoch_seconds(col("quarter") * QUARTER_HOUR).alias("window_start"),
        from_epoch_seconds((col("quarter") + 1) * QUARTER_HOUR).alias("window_end"),
        requests,
        errors,
        error_rate.alias("error_share"),
        baseline_rate.alias("recent_share"),
        try_divide(error_rate - baseline_rate, sqrt(variance)).alias("z_score"),
    )
    return scored_df.filter(
        (errors >= rule.min_errors)
        & (col("error_share") >= rule.min_ratio * col("recent_share"))
        & (col("z_score") >= rule.min_z_score)
    )


def stream_live_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as a stream and return the alerts raised."""
    return Snapshot(spark, backfill_log(spark, data_dir, raise_error_alerts)).read(
        ERROR_ALERTS
    )
