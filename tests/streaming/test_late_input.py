"""Tests for streaming jobs with late, duplicate or out-of-order input."""

from tallyworks.jobs.census_revisions import PENDING_REVISIONS
from tallyworks.sources import snapshots
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import CENSUS, CENSUS_REVISIONS
from tallyworks.streaming.counters import (
    TOP_HOSTS,
    TRAFFIC_WINDOWS,
    track_top_hosts,
    track_traffic_windows,
)
from tallyworks.streaming.revisions import (
    read_current_totals,
    initialise_totals,
    track_revisions,
)
from tallyworks.streaming.sessions import (
    SESSION_CHANGES,
    compact_sessions,
    read_current_sessions,
    track_sessions,
)
from tests.builders import timestamp_at, line, log_rows, table
from tests.comparing import collect_sorted

DAY = 86400


def test_top_hosts_retains_counts_for_unranked_hosts_across_micro_batches(inbox):
    query = inbox.start(track_top_hosts, every="100 milliseconds")
    try:
        inbox.deliver(
            log_rows(
                [line(host=f"h{i:02}") for i in range(20)] * 3 + [line(host="z")] * 2
            )
        )
        query.processAllAvailable()
        assert "z" not in dict(inbox.published(TOP_HOSTS))
        inbox.deliver(log_rows([line(host="z")] * 2), days_old=30)
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(inbox.published(TOP_HOSTS)) == {f"h{i:02}": 3 for i in range(19)} | {
        "z": 4
    }


def test_late_event_merges_two_sessions_across_midnight(inbox):
    old_session = ("a.example", timestamp_at(-500_000), timestamp_at(-500_000), 1, 10)
    inbox.run(track_sessions, log_rows([line(-500_000), line(-1700), line(1900)]))
    assert len(inbox.published(read_current_sessions)) == 3
    inbox.run(track_sessions, log_rows(["no time in this batch"]))
    inbox.run(track_sessions, log_rows([line(100)]))
    assert inbox.published(read_current_sessions) == [
        old_session,
        ("a.example", timestamp_at(-1700), timestamp_at(1900), 3, 30),
    ]


def test_multi_day_session_can_be_extended_at_both_ends(inbox):
    def make_half_hourly_rows(start, end):
        return log_rows(line(second, size=1) for second in range(start, end + 1, 1800))

    inbox.run(track_sessions, make_half_hourly_rows(-1, DAY - 1))
    inbox.run(track_sessions, make_half_hourly_rows(DAY + 1799, 5 * DAY - 1))
    inbox.run(
        track_sessions, log_rows([line(-1801, size=1), line(5 * DAY + 1799, size=1)])
    )
    assert inbox.published(read_current_sessions) == [
        ("a.example", timestamp_at(-1801), timestamp_at(5 * DAY + 1799), 243, 243)
    ]


def test_very_late_event_does_not_rewrite_other_date_partitions(spark, inbox):
    def get_data_files():
        return set(Snapshot(spark, inbox.output_dir).read(SESSION_CHANGES).inputFiles())

    inbox.run(track_sessions, log_rows([line(0), line(5 * DAY)]))
    files_before = get_data_files()
    inbox.run(track_sessions, log_rows([line(-900 * DAY)]))
    assert get_data_files() > files_before


def test_stale_upsert_does_not_undo_newer_delete(spark, inbox):
    def make_cell(section, name, men):
        return (section, "D", 1, name, 30, men, None, 0, 0)

    initialise_totals(
        table(spark, [make_cell(n, f"N{n}", 1) for n in (1, 2, 3)], CENSUS.schema),
        inbox.output_dir,
    )
    inbox.run(
        track_revisions,
        [(1, timestamp_at(9), "delete", *make_cell(1, "N1", None))],
        CENSUS_REVISIONS,
    )
    stale_upsert = (2, timestamp_at(5), "upsert", *make_cell(1, "N1", 50))
    reassignment = (3, timestamp_at(0), "upsert", *make_cell(2, "N3 ", 7))
    inbox.run(
        track_revisions, [stale_upsert, reassignment, reassignment], CENSUS_REVISIONS
    )
    assert collect_sorted(read_current_totals(spark, inbox.output_dir)) == [
        ("D", "N3", 8, None, 0, 0)
    ]


def test_single_event_writes_only_changed_sessions(spark, inbox):
    inbox.run(
        track_sessions,
        log_rows([line(0, f"h{i}") for i in range(50)] + [line(9000, "h0")]),
    )
    changes_before = inbox.published(SESSION_CHANGES)
    inbox.run(track_sessions, log_rows([line(1800, "h0")]))
    assert sorted(inbox.published(SESSION_CHANGES)) == sorted(
        [
            *changes_before,
            ("h0", timestamp_at(0), timestamp_at(0), 1, 10, True),
            ("h0", timestamp_at(0), timestamp_at(1800), 2, 20, False),
        ]
    )
    sessions = inbox.published(read_current_sessions)
    compact_sessions(spark, inbox.output_dir)
    assert (
        len(inbox.published(SESSION_CHANGES)) == 51
        and inbox.published(read_current_sessions) == sessions
    )


def test_revising_every_section_does_not_rewrite_base_table(spark, inbox, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_APPENDS", 2)
    cells = [(section, "D", 1, "N", 30) for section in range(50)]
    initialise_totals(
        table(spark, [(*cell, 1, 1, None, None) for cell in cells * 2], CENSUS.schema),
        inbox.output_dir,
    )
    files_before = Snapshot(spark, inbox.output_dir).read(CENSUS).inputFiles()
    for men in (2, 3):
        feed = [
            (
                100 * men + cell[0],
                timestamp_at(men),
                "upsert",
                *cell,
                men,
                None,
                0,
                None,
            )
            for cell in cells
        ]
        inbox.run(track_revisions, feed, CENSUS_REVISIONS)
    assert inbox.published(read_current_totals) == [("D", "N", 150, None, 0, None)]
    assert Snapshot(spark, inbox.output_dir).read(CENSUS).inputFiles() == files_before
    assert len(inbox.published(PENDING_REVISIONS)) == 50


def test_window_start_is_inclusive_and_end_is_exclusive(inbox):
    inbox.run(track_traffic_windows, log_rows([line(900, status=599, size="-")]))
    inbox.run(track_traffic_windows, log_rows([line(899, status=404, size=-3)]))
    assert inbox.published(TRAFFIC_WINDOWS) == [
        (timestamp_at(-2700), timestamp_at(900), 1, 1, 0, -3),
        *(
            (timestamp_at(start), timestamp_at(start + 3600), 2, 1, 1, -3)
            for start in (-1800, -900, 0)
        ),
        (timestamp_at(900), timestamp_at(4500), 1, 0, 1, None),
    ]
