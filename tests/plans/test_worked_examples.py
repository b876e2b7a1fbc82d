"""Tests with hand-calculated results, using synthetic rows that cover each rule's edge cases."""

import pytest

from tallyworks.plans.census.ages import age_pyramid
from tallyworks.plans.census.changes import cell_changes, yearly_growth
from tallyworks.plans.census.nationality import top_foreign_sections
from tallyworks.plans.census.revisions import revision_history
from tallyworks.plans.census.totals import area_rollup
from tallyworks.plans.weblog import (
    hosts,
    navigation,
    quality,
    resources,
    sessions,
    traffic,
)
from tallyworks.plans.weblog.associations import pages_viewed_together
from tallyworks.plans.weblog.parsing import accepted_requests, timed_requests
from tallyworks.plans.weblog.terms import is_page_view
from tallyworks.sources.tables import ACCESS_LOG, CENSUS, CENSUS_REVISIONS
from tests.builders import timestamp_at, line, log, table
from tests.comparing import assert_same_rows

DAY = 86400
INVALID_TIMESTAMP = "30/Feb/2024:00:00:00"


@pytest.fixture
def timed(spark):
    return lambda *lines: timed_requests(log(spark, lines))


@pytest.fixture
def accepted(spark):
    return lambda *lines: accepted_requests(log(spark, lines))


@pytest.fixture
def census(spark):
    return lambda *rows: table(spark, rows, CENSUS.schema)


def residents(counts, section=1, district="D", name="N", age=30):
    return (section, district, 1, name, age, *counts)


def check(result_df, *expected):
    assert_same_rows(result_df.collect(), expected)


def test_daily_summary(timed):
    first_day = [
        line(7200, "a", "/x", 399, 5),
        line(3600, "A", "/x", 400, -7),
        line(DAY - 1, "a", "/X", 600, "-"),
    ]
    second_day = [
        line(DAY, "a", size="-"),
        *[line(DAY + 3600, "b", status=599, size="-")] * 2,
    ]
    check(
        traffic.daily_summary(
            timed(*first_day, *second_day, line(time=INVALID_TIMESTAMP))
        ),
        ("2024-03-10", 3, 2, 2, 2, -2, 1, 1),
        ("2024-03-11", 3, 2, 1, 1, None, 2, 1),
    )


def test_status_shares_by_day(accepted):
    lines = [line(status=status) for status in (199, 200, 299, 300, 499, 499, 500, 600)]
    check(
        traffic.status_shares_by_day(
            accepted(*lines, line(status=404, time=INVALID_TIMESTAMP), "junk")
        ),
        ("2024-03-10", 2, 1, 2, 1, 2, 25.0, 12.5),
        (None, 0, 0, 1, 0, 0, 100.0, 0.0),
    )


def test_gap_of_exactly_ten_minutes_is_not_an_outage(timed):
    lines = [line(second) for second in (1201, 0, 600, 600, 1202, 2 * DAY)]
    check(
        traffic.outage_gaps(timed(*lines)),
        (timestamp_at(600), timestamp_at(1201), 601),
        (timestamp_at(1202), timestamp_at(2 * DAY), 2 * DAY - 1202),
    )


def test_broken_links(accepted):
    lines = [
        line(5, "a", "/x", 404),
        line(9, "A", "/x", 404),
        line(0, "a", "/x", 404, time=INVALID_TIMESTAMP),
    ]
    lines += [
        line(7, "a", "/x", 399),
        line(8, "a", "/x", 400),
        line(0, "a", "/y", 404, time=INVALID_TIMESTAMP),
        line(),
    ]
    check(
        resources.broken_links(accepted(*lines)),
        ("/x", 3, 2, timestamp_at(5), timestamp_at(9), timestamp_at(7)),
        ("/y", 1, 1, None, None, None),
    )


def test_directory_rollup(accepted):
    lines = [
        line(0, "a", "/a/b.gif?c/d/", size=3),
        line(0, "b", "/a//", size="-"),
        line(0, "a", "/A"),
    ]
    rollup_df = resources.directory_rollup(accepted(*lines, line(0, "c", "a/")))
    check(rollup_df, ("/", 0, 3, 2, 13), ("/a/", 1, 2, 2, 3), ("/a//", 2, 1, 1, None))


def test_file_type_traffic_handles_extensions_of_any_length(accepted):
    lines = [
        line(resource=path)
        for path in ("/site.webmanifest", "/README", "/v1.2/run?a.b", "/a.", "/d.x/")
    ]
    lines += [
        line(resource="/a.tar.GZ", status=304, size="-"),
        line(resource="/b.gz", status=500, size="-"),
    ]
    check(
        resources.file_type_traffic(accepted(*lines)),
        ("webmanifest", 1, 10, 0, 0.0),
        ("(none)", 3, 30, 0, 0.0),
        ("(directory)", 1, 10, 0, 0.0),
        ("gz", 2, None, 1, 0.5),
    )


def test_host_profiles(accepted):
    lines = [
        line(DAY, "a", "/b", 404, -1),
        line(DAY - 1, "a", "/Z"),
        line(0, "A", size="-", time=INVALID_TIMESTAMP),
    ]
    check(
        hosts.host_profiles(accepted(*lines)),
        ("a", 2, 1, 2, 9, timestamp_at(DAY - 1), timestamp_at(DAY), 2, "/Z"),
        ("A", 1, 0, 1, None, None, None, 0, "/"),
    )


def test_retention_weeks_begin_on_monday(timed):
    lines = [
        line(DAY - 1, "a"),
        line(0, "b"),
        line(DAY, "a"),
        line(DAY, "c"),
        line(15 * DAY, "b"),
        line(16 * DAY, "b"),
    ]
    check(
        hosts.host_retention(timed(*lines)),
        ("2024-03-04", 0, 2, 1.0),
        ("2024-03-04", 1, 1, 0.5),
        ("2024-03-04", 3, 1, 0.5),
        ("2024-03-11", 0, 1, 1.0),
    )


def test_client_networks(accepted):
    names = [
        "A.b.Example",
        "a.b.example",
        "x.b.example",
        "Ñ",
        "10.1.2.3",
        "10.1.2",
        "FE80:1:2::",
        "a:b",
    ]
    check(
        hosts.client_networks(
            accepted(
                *(line(host=name, size="-" if ":" in name else 1) for name in names)
            )
        ),
        ("name", "b.example", 3, 2, 3, 0.375),
        ("name", "Ñ", 1, 1, 1, 0.125),
        ("ipv4", "10.1", 1, 1, 1, 0.125),
        ("name", "1.2", 1, 1, 1, 0.125),
        ("ipv6", "fe80:1", 1, 1, None, 0.125),
        ("ipv6", "a:b", 1, 1, None, 0.125),
    )


def test_delivery_audit(spark):
    files = {
        "access-2024-03-13.log": [line(0), line(0), line(3 * DAY - 1), "junk"],
        "access-2024-03-10.log": [line(0), line(DAY), line(DAY)],
        "access-2024-02-30.log": ["junk"],
    }
    log_df = table(
        spark,
        [(0, name, value) for name, values in files.items() for value in values],
        ACCESS_LOG.schema,
    )
    check(
        quality.delivery_audit(log_df),
        ("access-2024-02-30.log", 1, 0, None, None),
        ("access-2024-03-10.log", 3, 1, 0, 0),
        ("access-2024-03-13.log", 4, 3, 3, 3),
    )


def test_parser_comparison(spark):
    lines = [
        line(size="-"),
        line(protocol="HTTP/V1.0"),
        line().replace("-04", "+04"),
        "",
    ]
    matching = [
        (field, 2, 0, 1, 1)
        for field in ("host", "method", "resource", "status", "size")
    ]
    check(
        quality.parser_comparison(log(spark, lines)),
        *matching,
        ("timestamp", 2, 0, 0, 2),
        ("protocol", 1, 1, 1, 1),
    )


def test_page_transitions_time_out_after_30_minutes_and_break_ties_by_page(timed):
    views = [
        (0, "a", "/b/"),
        (0, "a", "/a/?q"),
        (9, "a", "/i.gif"),
        (1800, "a", "/a/"),
        (3601, "a", "/c/"),
    ]
    views += [(0, "b", "/a/"), (1, "b", "/a/"), (2, "b", "/c/")]
    counts_df = navigation.count_page_transitions(
        timed(*(line(*view) for view in views))
    )
    check(
        navigation.page_transitions(counts_df),
        ("/a/", "/b/", 1, 0.5),
        ("/a/", "/c/", 1, 0.5),
        ("/b/", "/a/", 1, 1.0),
    )


def test_repeated_views_are_counted_and_are_not_bounces(timed):
    lines = [
        line(0, "a"),
        line(0, "a"),
        line(0, "b"),
        line(1800, "b", "/x/"),
        line(3601, "b"),
    ]
    check(
        navigation.entry_and_exit_pages(timed(*lines)),
        ("/", 4, 3, 2, 1, 1 / 3, 0.5),
        ("/x/", 1, 0, 1, 0, None, 1.0),
    )


def test_every_page_view_is_counted(spark, dirty_dir):
    requests_df = timed_requests(ACCESS_LOG.load(spark, dirty_dir))
    total_views = sum(
        row.views for row in navigation.entry_and_exit_pages(requests_df).collect()
    )
    assert total_views == requests_df.filter(is_page_view()).count()


def test_broken_link_sources(timed):
    lines = [
        line(0, "a", "/p/"),
        *(line(second, "a", "/x", 404) for second in (0, 1800, 1801)),
    ]
    lines.append(line(5, "b", "/x", 404))
    check(
        navigation.broken_link_sources(timed(*lines)),
        ("/x", "/p/", 2, 1),
        ("/x", None, 2, 2),
    )


def test_pages_viewed_together(timed):
    frequent = [
        line(second, f"h{n}", page)
        for n in range(5)
        for second, page in ((0, "/"), (0, "/"), (1800, "/a/"))
    ]
    infrequent = [
        line(second, f"g{n}", page)
        for n in range(4)
        for second, page in ((0, "/"), (1, "/b/"))
    ]
    pairs_df = pages_viewed_together(
        timed(*frequent, *infrequent, line(3601, "h0", "/b/"))
    )
    check(
        pairs_df, ("/", "/a/", 5, 0.5, 5 / 9, 10 / 9), ("/a/", "/", 5, 0.5, 1.0, 10 / 9)
    )


def test_peak_concurrency_treats_session_bounds_as_inclusive(timed):
    lines = [
        line(-100, "a"),
        line(-50, "b"),
        line(100, "a"),
        line(100, "c"),
        line(101, "d"),
        line(101, "e"),
    ]
    peaks_df = sessions.peak_concurrency(sessions.sessions(timed(*lines)))
    check(
        peaks_df,
        ("2024-03-09", 2, timestamp_at(-50)),
        ("2024-03-10", 2, timestamp_at(100)),
    )


def test_age_pyramid(census):
    rows = [
        residents((1, -1, None, 2), age=100),
        residents((0, 1, None, 0), age=120),
        residents((9,) * 4, age=121),
    ]
    groups = [
        ("spanish", "men"),
        ("spanish", "women"),
        ("foreign", "men"),
        ("foreign", "women"),
    ]
    check(
        age_pyramid(census(*rows, residents((None,) * 4, district=None, age=4))),
        *(
            ("D", 100, *group, population, 25.0 * population)
            for group, population in zip(groups, (1, 1, 0, 2))
        ),
        *((None, 0, *group, 0, None) for group in groups),
    )


def test_area_rollup_distinguishes_null_from_empty_names(census):
    check(
        area_rollup(
            census(residents((1, 2, 1, -5), name=None), residents((None,) * 4, name=""))
        ),
        ("city", None, None, None, 4, 1, 25.0),
        ("district", "D", None, None, 4, 1, 25.0),
        ("neighbourhood", "D", None, None, 4, 1, 25.0),
        ("neighbourhood", "D", "", None, 0, 0, None),
        ("section", "D", None, 1, 4, 1, 25.0),
        ("section", "D", "", 1, 0, 0, None),
    )


def test_cell_changes(census):
    before = [
        residents((1, 0, 0, 0), 1),
        *[residents((1, None, -1, 0), 2)] * 2,
        residents((0,) * 4, 3),
    ]
    after = [
        residents((0, 1, 0, 0), 1),
        residents((2, 0, 0, 0), 2, name="renamed"),
        residents((None,) * 4, 4),
    ]
    changes_df = cell_changes(
        census(*before), census(*after, residents((1,) * 4, age=None))
    )
    check(
        changes_df,
        (1, 30, "changed", 1, 1),
        (3, 30, "removed", 0, None),
        (4, 30, "added", None, 0),
    )


def test_yearly_growth(census):
    before_df = census(
        residents((4, 0, 0, -1), name=None), residents((None,) * 4, name="")
    )
    after_df = census(
        residents((1, 1, 1, 0), name=None),
        residents((2, 0, 0, 0), name=""),
        residents((1, 0, 0, 0)),
    )
    growth_df = yearly_growth(before_df, after_df)
    check(
        growth_df,
        ("D", None, 4, 3, -1, -25.0),
        ("D", "", 0, 2, 2, None),
        ("D", "N", None, 1, None, None),
    )


def test_top_foreign_sections_break_ties_by_section(census):
    rows = [residents((1, 0, 1, 0), section, None) for section in range(11, 0, -1)]
    rows += [residents((0, 0, 0, 2), 12, None), residents((0, -1, None, 0), 13, None)]
    tied_rows = (
        (None, section + 1, section, 2, 0.5, 13 / 24) for section in range(1, 10)
    )
    check(
        top_foreign_sections(census(*rows)), (None, 1, 12, 2, 1.0, 13 / 24), *tied_rows
    )


def test_revision_history(spark):
    feed = [
        (2, timestamp_at(0), "upsert"),
        (1, timestamp_at(0), "delete"),
        (3, timestamp_at(30), "UPSERT"),
        *[(0, timestamp_at(600), "upsert")] * 2,
    ]
    revisions_df = table(
        spark,
        [(*revision, *residents((1,) * 4)) for revision in feed],
        CENSUS_REVISIONS.schema,
    )
    history_df = revision_history(revisions_df).select(
        "revision_id", "valid_from", "valid_to"
    )
    check(
        history_df,
        (1, timestamp_at(0), timestamp_at(0)),
        (2, timestamp_at(0), timestamp_at(600)),
        (0, timestamp_at(600), None),
    )
