"""Tests for streaming job recovery after crashes at critical points in a micro-batch."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import CENSUS, CENSUS_REVISIONS
from tallyworks.streaming.counters import (
    DAILY_ERRORS,
    TOP_HOSTS,
    TRAFFIC_WINDOWS,
    track_daily_errors,
    track_top_hosts,
    track_traffic_windows,
)
from tallyworks.streaming.ingest import PARSED_LOG, ingest_stream
from tallyworks.streaming.revisions import (
    read_current_totals,
    initialise_totals,
    track_revisions,
)
from tallyworks.streaming.sessions import read_current_sessions, track_sessions
from tests.builders import timestamp_at, line, log_rows, table
from tests.comparing import collect_sorted

# Each job, its output table or reader, and the expected rows after one 404 request at each of seconds 0, 1 and 2.
JOBS = {
    "daily errors": (track_daily_errors, DAILY_ERRORS, [("2024-03-10", 3)]),
    "top hosts": (track_top_hosts, TOP_HOSTS, [("a.example", 3)]),
    "sessions": (
        track_sessions,
        read_current_sessions,
        [("a.example", timestamp_at(0), timestamp_at(2), 3, 30)],
    ),
    "traffic windows": (
        track_traffic_windows,
        TRAFFIC_WINDOWS,
        [
            (timestamp_at(start), timestamp_at(start + 3600), 3, 3, 0, 30)
            for start in (-2700, -1800, -900, 0)
        ],
    ),
}


def delivery(index):
    return log_rows([line(index, status=404)], first_id=index)


@pytest.fixture(params=["before publishing", "after publishing"])
def run_and_die(request, inbox, monkeypatch):
    original_publish = Snapshot.publish

    def simulate_crash(snapshot):
        if request.param == "after publishing":
            original_publish(snapshot)
        raise RuntimeError("killed")

    def run(*args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(Snapshot, "publish", simulate_crash)
            inbox.run(*args)

    return run


@pytest.mark.parametrize("name", JOBS)
def test_batch_is_counted_exactly_once_after_crash(inbox, run_and_die, name):
    job, table_or_reader, expected = JOBS[name]
    inbox.run(job, delivery(0))
    run_and_die(job, delivery(1))
    inbox.run(job, delivery(2))
    assert inbox.published(table_or_reader) == expected


def test_revision_updates_totals_exactly_once_after_crash(spark, inbox, run_and_die):
    def make_cell(section, men):
        return (section, "D", 1, "N", 30, men, None, 0, 0)

    initialise_totals(
        table(spark, [make_cell(1, 1), make_cell(2, 10)], CENSUS.schema),
        inbox.output_dir,
    )
    run_and_die(
        track_revisions,
        [(1, timestamp_at(0), "upsert", *make_cell(1, 100))],
        CENSUS_REVISIONS,
    )
    inbox.run(
        track_revisions,
        [(2, timestamp_at(0), "upsert", *make_cell(3, 1000))],
        CENSUS_REVISIONS,
    )
    assert inbox.published(read_current_totals) == [("D", "N", 1110, None, 0, 0)]


def test_ingest_is_idempotent_on_batch_replay(spark, inbox):
    inbox.run(ingest_stream, delivery(0))
    inbox.run(ingest_stream, delivery(1))
    # Delete the second batch's commit log entry so Spark treats it as incomplete and replays it.
    for commit_file in Path(inbox.output_dir, "progress/commits").glob("*1*"):
        commit_file.unlink()
    inbox.run(ingest_stream, delivery(2))
    assert collect_sorted(
        PARSED_LOG.read_output(spark, inbox.output_dir).select("line_id")
    ) == [(0,), (1,), (2,)]
