"""Test the strict and lenient log parsers and the traffic reports against hand-computed results."""

from datetime import datetime

import pytest

from tallyworks.plans.weblog import reports
from tallyworks.plans.weblog.parsing import (
    FIELDS,
    accepted_requests,
    parse_lenient,
    parse_strict,
    requests_with_status,
    timed_requests,
)
from tests.builders import log

# Synthetic log lines, including deliberately malformed ones.
LINES = [
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /index.html HTTP/1.0" 200 6000',
    'b.example - - [01/Jul/1995:13:05:00\t-0400] "GET /gone.gif HTTP/1.0" 404 -',
    'a.example - - [01/Jul/1995:23:59:59 -0800] "HEAD /index.html HTTP/V1.0" 304 0',
    'c.example - - [02/Jul/1995:08:00:00 -0400] "GET /old.html" 404 512',
    'd.example - - [02/Jul/1995:09:00:00 +0100] "GET /index.html HTTP/1.0" 200 100',
    'e.example - - [02/Jul/1995:10:00:00 -0400] "GET /a 123 b.html HTTP/1.0" 404 -',
    "truncated-record",
    'f.example - - [31/Jun/1995:11:00:00 -0400] "GET /big.iso HTTP/1.0" 200 3000000000',
]
REJECTED = ("", None, "Unknown", "", "Unknown", None, None)
FIRST = (
    "a.example",
    datetime(1995, 7, 1, 0, 0, 1),
    "GET",
    "/index.html",
    "HTTP/1.0",
    200,
    6000,
)
SECOND = (
    "b.example",
    datetime(1995, 7, 1, 13, 5),
    "GET",
    "/gone.gif",
    "HTTP/1.0",
    404,
    None,
)
LAST = ("f.example", None, "GET", "/big.iso", "HTTP/1.0", 200, None)
EXPECTED_REPORTS = {
    "protocols": [("HTTP/1.0", 4), ("Unknown", 4)],
    "statuses": [(None, 4), (200, 2), (304, 1), (404, 1)],
    "methods": [("Unknown", 4), ("GET", 3), ("HEAD", 1)],
    "resource_bytes": [("/index.html", 6000)],
    "resource_hits": [("", 4)],
    "days": [(None, 5), ("1995-07-01", 3)],
    "hosts": [("", 4), ("a.example", 2), ("b.example", 1), ("f.example", 1)],
    "hours": [(None, 5), (0, 1), (13, 1), (23, 1)],
    "daily_404": [("1995-07-01", 1)],
}


@pytest.fixture
def lines(spark):
    return log(spark, LINES)


def test_strict_parsing_rejects_malformed_lines_entirely(lines):
    normalized_row = (
        "a.example",
        datetime(1995, 7, 1, 23, 59, 59),
        "HEAD",
        "/index.html",
        "HTTP/1.0",
        304,
        0,
    )
    parsed_df = parse_strict(lines).orderBy("line_id").select(*FIELDS)
    assert parsed_df.collect() == [FIRST, SECOND, normalized_row, *[REJECTED] * 4, LAST]


def test_lenient_parsing_extracts_partial_records_without_normalizing(lines):
    assert parse_lenient(lines).orderBy("line_id").select(*FIELDS).collect() == [
        FIRST,
        SECOND,
        (
            "a.example",
            datetime(1995, 7, 1, 23, 59, 59),
            "HEAD",
            "/index.html",
            "HTTP/V1.0",
            304,
            0,
        ),
        (
            "c.example",
            datetime(1995, 7, 2, 8),
            "GET",
            '/old.html"',
            "/old.html",
            404,
            512,
        ),
        ("d.example", None, "GET", "/index.html", "HTTP/1.0", 200, 100),
        ("e.example", datetime(1995, 7, 2, 10), "GET", "/a", "HTTP/1.0", 123, None),
        ("", None, "", "", "", None, None),
        LAST,
    ]


def test_request_filters_select_expected_lines(lines):
    def collect_line_ids(requests_df):
        return sorted(row.line_id for row in requests_df.collect())

    assert collect_line_ids(accepted_requests(lines)) == [0, 1, 2, 7]
    assert collect_line_ids(timed_requests(lines)) == [0, 1, 2]
    assert collect_line_ids(requests_with_status(lines, 404)) == [1]


@pytest.mark.parametrize(
    "report", reports.STANDARD_REPORTS, ids=lambda report: report.name
)
def test_each_report_counts_rejected_lines_and_breaks_ties_by_key(lines, report):
    assert (
        reports.traffic_report(parse_strict(lines), report).collect()
        == EXPECTED_REPORTS[report.name]
    )


def test_single_pass_reports_match_individual_reports(lines):
    assert {
        name: df.collect()
        for name, df in reports.traffic_reports(parse_strict(lines)).items()
    } == EXPECTED_REPORTS
