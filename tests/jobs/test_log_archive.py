import pytest

from tallyworks.jobs.log_retention import (
    ARCHIVED_REQUESTS,
    archive_requests,
    maintain_archive,
)
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.sources.snapshots import Snapshot
from tests.builders import line, log
from tests.comparing import collect_sorted, write_task_metrics

DAY = 86400


def test_summarises_expired_days_and_compacts_small_files_exactly_once(
    spark, tmp_path, monkeypatch
):
    store = str(tmp_path)
    for batch in (
        [line(-1, "a", size="-"), line(0), line(DAY)],
        [line(-1, "A", size="-"), line(0)],
    ):
        archive_requests(timed_requests(log(spark, batch)).coalesce(1), store)

    def read_archive(*days):
        return Snapshot(spark, store).read(ARCHIVED_REQUESTS, days or None)

    retained_rows = collect_sorted(read_archive("2024-03-10", "2024-03-11"))
    untouched_files = read_archive("2024-03-11").inputFiles()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Snapshot, "publish", lambda _: 1 / 0)
        maintain_archive(spark, store, "2024-03-10")
    assert collect_sorted(maintain_archive(spark, store, "2024-03-10")) == [
        ("2024-03-09", "expired", 2, 2, None, 2, 0),
        ("2024-03-10", "kept", 2, 1, 20, 2, 1),
        ("2024-03-11", "kept", 1, 1, 10, 1, 1),
    ]
    assert (
        collect_sorted(read_archive()),
        read_archive("2024-03-11").inputFiles(),
    ) == (retained_rows, untouched_files)

    files = read_archive().inputFiles()
    assert [
        row[2:] for row in collect_sorted(maintain_archive(spark, store, "2024-03-10"))
    ] == [
        (2, 2, None, 0, 0),
        (2, 1, 20, 1, 1),
        (1, 1, 10, 1, 1),
    ]
    assert read_archive().inputFiles() == files


def test_load_and_compaction_tasks_do_not_buffer_rows(spark, tmp_path):
    store = str(tmp_path)
    batch = log(spark, [line(index % 2 * DAY) for index in range(100)])

    def run_job():
        for _ in range(2):
            archive_requests(timed_requests(batch).coalesce(1), store)
        return maintain_archive(spark, store, "2024-03-10")

    daily_summary, tasks = write_task_metrics(spark, run_job)
    assert collect_sorted(daily_summary) == [
        (day, "kept", 100, 1, 1000, 2, 1) for day in ("2024-03-10", "2024-03-11")
    ]
    assert [(rows, memory) for rows, memory in tasks if rows > 2] == [(100, 0)] * 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
