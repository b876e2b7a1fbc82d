"""Incremental sessionisation of the log stream, including late-arriving lines.

Spark's ``session_window`` must either drop late lines or keep and re-emit every session indefinitely.
Instead, sessions are stored in a table partitioned by start date, with an extra partition for the few
that last over a day. Each batch reads only the sessions for its hosts on nearby dates, and appends
only the changes: the new sessions, and a tombstone for each session they replace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.clock import (
    DAY,
    format_date,
    from_epoch_seconds,
    to_epoch_seconds,
)
from tallyworks.operators.placement import cached
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.plans.weblog.sessions import merge_sessions, sessions
from tallyworks.plans.weblog.terms import VISIT_TIMEOUT
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import Table
from tallyworks.streaming.backfill import backfill_log
from tallyworks.streaming.sinks import update_snapshot_per_batch

SESSION_CHANGES = Table(
    "session_changes",
    "host string, session_start timestamp_ntz, session_end timestamp_ntz, requests bigint, bytes bigint, "
    "is_removal boolean",
)

_LONG_SESSIONS_PARTITION = "long"
# Sessions only grow, so the key of a removed session version is never reused.
_VERSION_KEYS = ["host", "session_start", "requests"]


def track_sessions(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the table read by :func:`read_current_sessions`. A late line may extend a session or merge two."""
    return update_snapshot_per_batch(lines, output_dir, _merge_batch, every=every)


def read_current_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all sessions as of the latest batch."""
    return _resolve_changes(Snapshot(spark, output_dir).read(SESSION_CHANGES)).drop(
        "is_removal"
    )


def compact_sessions(spark: SparkSession, output_dir: str) -> None:
    """Rewrite the partitions that changed since their last compaction, dropping superseded sessions."""
    snapshot = Snapshot(spark, output_dir)
    if snapshot.merge_appends(SESSION_CHANGES, _resolve_changes, at_least=2):
        snapshot.publish()


def _merge_batch(snapshot: Snapshot, lines: DataFrame) -> None:
    is_long = to_epoch_seconds("session_end") - to_epoch_seconds("session_start") > DAY
    partition = when(is_long, _LONG_SESSIONS_PARTITION).otherwise(
        format_date("session_start")
    )
    with cached(sessions(timed_requests(lines))) as incoming:
        candidates = snapshot.read(
            SESSION_CHANGES,
            [_LONG_SESSIONS_PARTITION, *_candidate_start_days(incoming)],
        )
        stored = _resolve_changes(candidates.join(incoming, "host", "left_semi")).drop(
            "is_removal"
        )
        merged = merge_sessions(stored.unionByName(incoming))
        combined = merged.withColumn("is_removal", lit(False)).unionByName(
            stored.withColumn("is_removal", lit(True))
        )
        changes = combined.groupBy(*merged.columns).agg(
            F.max("is_removal").alias("is_removal"), count("*").alias("n")
        )
        snapshot.append_partitions(
            SESSION_CHANGES, changes.filter("n = 1").drop("n"), partition
        )
    snapshot.merge_appends(SESSION_CHANGES, _resolve_changes)


def _resolve_changes(changes: DataFrame) -> DataFrame:
    """Return the sessions in the change log that have no matching tombstone."""
    added = changes.filter("NOT is_removal")
    removed = changes.filter("is_removal")
    return added.join(removed, _VERSION_KEYS, "left_anti").select(changes.columns)


def _candidate_start_days(incoming: DataFrame) -> list[str]:
    """Return the dates on which a session of at most a day could start and still merge with an incoming one."""
    first_day = from_epoch_seconds(
        to_epoch_seconds("session_start") - (VISIT_TIMEOUT + DAY)
    ).cast("date")
    last_day = from_epoch_seconds(to_epoch_seconds("session_end") + VISIT_TIMEOUT).cast(
        "date"
    )
    days = incoming.select(
        explode(sequence(first_day, last_day)).alias("day")
    ).distinct()
    return [day for (day,) in days.select(format_date("day")).collect()]


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log as a stream and return the final sessions."""
    return read_current_sessions(spark, backfill_log(spark, data_dir, track_sessions))
