import math

import pytest

from tallyworks.catalog import load_duckdb_sql
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.streaming.alerts import (
    ERROR_ALERTS,
    detect_error_spikes,
    raise_error_alerts,
)
from tests.builders import timestamp_at, line, log_rows
from tests.comparing import assert_same_rows, duckdb_rows

QUARTER_HOUR = 900


def quarter_hour_lines(window_ids, errors):
    """Return 40 log lines for each given 15-minute window, the first `errors` of them with status 503."""
    return [
        line(n * QUARTER_HOUR + 20 * i, status=503 if i < errors else 200)
        for n in window_ids
        for i in range(40)
    ]


@pytest.fixture
def alerts_after(inbox):
    def run(lines):
        inbox.run(raise_error_alerts, log_rows(lines))
        return [alert[:-1] for alert in inbox.published(ERROR_ALERTS)]

    return run


def test_alerts_tolerate_clock_skew_and_resume_after_outage(alerts_after):
    future_lines = [line(23 * 3600 + 200 * i) for i in range(36)]
    assert alerts_after(quarter_hour_lines(range(8), errors=1) + future_lines) == []
    assert (
        len(
            alerts_after(
                quarter_hour_lines([8], errors=20)
                + quarter_hour_lines(range(300, 304), errors=1)
            )
        )
        == 1
    )
    alerts = alerts_after(
        quarter_hour_lines([304], errors=20) + quarter_hour_lines([305], errors=1)
    )
    assert [alert[0] for alert in alerts] == [
        timestamp_at(8 * QUARTER_HOUR),
        timestamp_at(304 * QUARTER_HOUR),
    ]


def test_alert_is_emitted_after_window_closes_and_never_updated(alerts_after):
    future_lines = [
        line(14 * 3600),
        line(time="10/Mar/2025:00:00:00"),
        line(time="10/Mar/2099:00:00:00"),
    ]
    assert alerts_after(future_lines[:1]) == []
    assert alerts_after([*quarter_hour_lines(range(8), errors=1), *future_lines]) == []
    assert alerts_after(quarter_hour_lines([8], errors=20)) == []
    alert = (
        timestamp_at(8 * QUARTER_HOUR),
        timestamp_at(9 * QUARTER_HOUR),
        40,
        20,
        0.5,
        0.025,
    )
    assert alerts_after(quarter_hour_lines([9], errors=1)) == [alert]
    assert alerts_after(
        quarter_hour_lines([3, 8], errors=40) + quarter_hour_lines([10], errors=1)
    ) == [alert]


def test_error_spikes_in_sample_log_match_reference_implementation(spark, large_dir):
    window_counts_sql = f"""
        SELECT epoch("timestamp")::BIGINT // {QUARTER_HOUR}, count(*), count(*) FILTER (status BETWEEN 400 AND 599)
        FROM ({load_duckdb_sql("timed_requests")}) GROUP BY ALL
    """
    counts = {
        window_id: pair
        for window_id, *pair in duckdb_rows(window_counts_sql, large_dir)
    }
    expected = []
    for window_id, (n, errors) in counts.items():
        recent_n, recent_errors = map(
            sum, zip(*(counts.get(window_id - lag, (0, 0)) for lag in range(1, 9)))
        )
        if errors >= 5 and recent_n and errors / n >= 2 * recent_errors / recent_n:
            pooled = (errors + recent_errors) / (n + recent_n)
            z = (errors / n - recent_errors / recent_n) / math.sqrt(
                pooled * (1 - pooled) * (1 / n + 1 / recent_n)
            )
            if z >= 4.5:
                expected.append((n, errors, z))
    spikes_df = detect_error_spikes(ACCESS_LOG.load(spark, large_dir)).select(
        "requests", "errors", "z_score"
    )
    assert expected
    assert_same_rows(spikes_df.collect(), expected)
