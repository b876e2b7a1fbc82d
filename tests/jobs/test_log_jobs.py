import shutil

import pytest
from pyspark.errors import AnalysisException

from tallyworks.jobs import log_ingest
from tallyworks.jobs.daily_totals import (
    DAILY_TOTALS,
    merge_log_files,
    read_daily_totals,
)
from tallyworks.jobs.log_export import export_log_files
from tallyworks.jobs.log_ingest import (
    QUARANTINE,
    REQUESTS,
    IncompleteLoadError,
    ingest_log,
)
from tallyworks.jobs.traffic_reports import write_traffic_reports
from tallyworks.plans.weblog.reports import STANDARD_REPORTS
from tallyworks.sources.snapshots import Snapshot
from tests.builders import line, log
from tests.comparing import collect_sorted

DAY = 86400


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def log_files(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.log").write_text(
        "".join(f"{line(second)}\n" for second in range(30))
    )
    (tmp_path / "in/two.log").write_text(f"{line(status=404)}\n\n")
    return str(tmp_path / "in")


def test_writes_one_table_per_traffic_report(spark, log_files, tmp_path):
    tables = write_traffic_reports(spark, log_files, str(tmp_path / "out"))
    expected_names = {report.name for report in STANDARD_REPORTS} | {
        "raw_preview",
        "parsed_preview",
    }
    assert (
        {path.name for path in (tmp_path / "out").iterdir()}
        == tables.keys()
        == expected_names
    )
    assert spark.read.parquet(str(tmp_path / "out/hosts")).collect() == [
        ("a.example", 31),
        ("", 1),
    ]
    assert (tables["raw_preview"].count(), tables["parsed_preview"].count()) == (3, 20)


def test_export_writes_headers_and_fails_if_output_exists(spark, log_files, tmp_path):
    output_dir = tmp_path / "out"
    assert export_log_files(spark, log_files, str(output_dir)).collect() == [
        ("HTTP/1.0", 31),
        ("", 1),
    ]
    lines_by_file = {
        path: path.read_text().splitlines() for path in output_dir.glob("*.csv")
    }
    assert {lines[0] for lines in lines_by_file.values()} == {
        "host,timestamp,method,resource,protocol,status,size"
    }
    assert sum(len(lines) - 1 for lines in lines_by_file.values()) == 32
    with pytest.raises(AnalysisException, match="already exists"):
        export_log_files(spark, log_files, str(output_dir))
    assert {
        path: path.read_text().splitlines() for path in output_dir.glob("*.csv")
    } == lines_by_file


def test_ingest_is_idempotent_across_crashes_and_reruns(spark, tmp_path, monkeypatch):
    raw_lines = [
        line(0),
        line(DAY),
        " ",
        "\t",
        line(time="30/Feb/2024:00:00:00"),
        line(0),
    ]
    output_dir = str(tmp_path)
    ingest_log(log(spark, raw_lines[:3]), output_dir)
    original_write = log_ingest.write_parquet
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            log_ingest,
            "write_parquet",
            lambda *args, **kwargs: stop(original_write(*args, **kwargs)),
        )
        ingest_log(log(spark, raw_lines), output_dir)
    for _ in range(2):
        ingest_log(log(spark, raw_lines), output_dir)

    requests_df = REQUESTS.read_output(spark, output_dir).select("line_id", "date")
    assert collect_sorted(requests_df) == [
        (0, "2024-03-10"),
        (1, "2024-03-11"),
        (5, "2024-03-10"),
    ]
    assert (tmp_path / "requests/date=2024-03-11").is_dir()
    assert collect_sorted(
        QUARANTINE.read_output(spark, output_dir).drop("log_file")
    ) == [
        (2, " ", "blank"),
        (3, "\t", "malformed"),
        (4, raw_lines[4], "bad_time"),
    ]


def test_ingest_ignores_uncommitted_files_from_killed_write(spark, tmp_path):
    lines_df = log(spark, [line()])
    ingest_log(lines_df, str(tmp_path / "complete"))
    # A completed task's files remain here if the application dies before the job commits.
    stale_task_dir = (
        tmp_path / "killed/requests/_temporary/0/task_202403100000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "complete/requests", stale_task_dir)
    ingest_log(lines_df, str(tmp_path / "killed"))
    assert REQUESTS.read_output(spark, str(tmp_path / "killed")).count() == 1


def test_ingest_accepts_batches_with_interleaved_ids(spark, tmp_path):
    lines_df = log(spark, [line(second) for second in range(5)])
    ingest_log(lines_df.filter("line_id % 2 = 0"), str(tmp_path))
    ingest_log(lines_df.filter("line_id % 2 = 1"), str(tmp_path))
    assert REQUESTS.read_output(spark, str(tmp_path)).count() == 5


def test_ingest_raises_on_incomplete_load(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_ingest, "write_parquet", lambda *args, **kwargs: None)
    with pytest.raises(IncompleteLoadError, match="lines=2.*lines=0"):
        ingest_log(log(spark, [line(), ""]), str(tmp_path))


def test_daily_totals_merge_late_data_and_skip_processed_files(
    spark, tmp_path, monkeypatch
):
    store_dir = str(tmp_path)
    first_df = log(
        spark, [line(-DAY, size="-"), line(0, size=5), "junk"], log_file="first.log"
    )
    second_df = log(
        spark,
        [line(1, status=404, size=-2), line(DAY), line(DAY)],
        log_file="second.log",
    )
    assert merge_log_files(first_df, store_dir) == 1
    totals_before_crash = collect_sorted(read_daily_totals(spark, store_dir))
    untouched_files = (
        Snapshot(spark, store_dir).read(DAILY_TOTALS, ["2024-03-09"]).inputFiles()
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Snapshot, "publish", stop)
        merge_log_files(second_df, store_dir)
    assert collect_sorted(read_daily_totals(spark, store_dir)) == totals_before_crash

    assert merge_log_files(first_df.union(second_df), store_dir) == 1
    assert merge_log_files(second_df, store_dir) == 0
    assert collect_sorted(read_daily_totals(spark, store_dir)) == [
        ("2024-03-09", "/", 1, 0, None),
        ("2024-03-10", "/", 2, 1, 3),
        ("2024-03-11", "/", 2, 0, 20),
    ]
    assert (
        Snapshot(spark, store_dir).read(DAILY_TOTALS, ["2024-03-09"]).inputFiles()
        == untouched_files
    )
