"""Backfill tasks must not buffer the rows they write in memory, as a sort before a partitioned write would."""

import pytest

from tallyworks.catalog import load_duckdb_sql
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.streaming import alerts, counters, ingest
from tests.builders import timestamp_at, line, write_data_folder
from tests.comparing import assert_matches_sql, write_task_metrics

LINES = 3600
# Row threshold that excludes writes to the count and alert tables, which are all smaller.
MANY_ROWS = 100


@pytest.fixture
def data_dir(tmp_path):
    """Write one request per second for an hour across three log files; the third 15-minute window is all errors."""
    lines = [
        line(second, f"host{second % 7}", status=500 if second // 900 == 2 else 200)
        for second in range(LINES)
    ]
    return write_data_folder(
        tmp_path,
        {ACCESS_LOG: [(n, f"{n // 1200}.log", text) for n, text in enumerate(lines)]},
    )


def run_with_memory_check(spark, query, data_dir, copies=1):
    result_df, task_metrics = write_task_metrics(spark, lambda: query(spark, data_dir))
    rows_written, peak_memory = zip(
        *(task for task in task_metrics if task[0] >= MANY_ROWS)
    )
    assert (sum(rows_written), max(peak_memory)) == (copies * LINES, 0)
    return result_df


def test_error_alerts(spark, data_dir):
    alerts_df = run_with_memory_check(spark, alerts.stream_live_error_alerts, data_dir)
    assert [(row.window_start, row.errors) for row in alerts_df.collect()] == [
        (timestamp_at(1800), 900)
    ]


def test_ingest(spark, data_dir):
    parsed_df = run_with_memory_check(
        spark, ingest.stream_log_ingest, data_dir, copies=2
    )
    assert_matches_sql(parsed_df, load_duckdb_sql("parsed_log_by_day"), data_dir)


def test_top_hosts(spark, data_dir):
    hosts_df = run_with_memory_check(spark, counters.stream_top_hosts, data_dir)
    assert_matches_sql(hosts_df, load_duckdb_sql("top_hosts"), data_dir)


def test_traffic_windows(spark, data_dir):
    windows_df = run_with_memory_check(spark, counters.stream_traffic_windows, data_dir)
    assert_matches_sql(windows_df, load_duckdb_sql("traffic_windows"), data_dir)
