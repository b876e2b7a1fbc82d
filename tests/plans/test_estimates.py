"""Test sketch-based estimates against exact results."""

import bisect
import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tallyworks.catalog import load_duckdb_sql
from tallyworks.plans.weblog import estimates
from tests.comparing import duckdb_rows


@pytest.fixture(params=["large_dir", "dirty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def accepted(columns, data_dir):
    rows = duckdb_rows(
        f"SELECT {columns} FROM ({load_duckdb_sql('accepted_requests')})", data_dir
    )
    return [row for row in rows if None not in row]


def test_host_estimates_are_within_five_percent(spark, data_dir):
    hosts_by_day = defaultdict(list)
    for day, host in accepted('"timestamp"::DATE, host', data_dir):
        hosts_by_day[day].append(host)
    result = {
        datetime.date.fromisoformat(r.date): r
        for r in estimates.approx_daily_hosts(spark, data_dir).collect()
    }
    assert result.keys() == hosts_by_day.keys()
    for day, row in result.items():
        weekly_hosts = {
            host
            for offset in range(7)
            for host in hosts_by_day.get(day - datetime.timedelta(offset), [])
        }
        assert row.requests == len(hosts_by_day[day])
        assert row.hosts_day == pytest.approx(
            len(set(hosts_by_day[day])), rel=0.05, abs=2
        )
        assert row.hosts_week == pytest.approx(len(weekly_hosts), rel=0.05, abs=2)


def test_heavy_hitters_include_all_frequent_resources_and_exclude_rare_ones(
    spark, data_dir
):
    hits = Counter(resource for (resource,) in accepted("resource", data_dir))
    total = hits.total()
    result = estimates.approx_heavy_resources(spark, data_dir).collect()
    assert {row.resource for row in result} >= {
        resource for resource, n in hits.items() if n >= 0.005 * total
    }
    for row in result:
        assert hits[row.resource] >= 0.004 * total
        assert row.hits == pytest.approx(hits[row.resource], abs=0.001 * total)
        assert row.total_requests == total


def test_heavy_hitter_at_threshold_is_found_when_cardinality_exceeds_sketch_capacity(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "40"})
    resource = when(col("id") % 200 == 0, "heavy").when(col("id") % 300 == 1, "light")
    requests_df = spark.range(600_000, numPartitions=7).select(
        resource.otherwise(col("id").cast("string")).alias("resource")
    )
    assert estimates.find_heavy_hitter_resources(requests_df).collect() == [
        ("heavy", pytest.approx(3000, abs=600), 600_000)
    ]


def test_quantiles_are_observed_sizes_within_rank_tolerance(spark, data_dir):
    sizes = defaultdict(list)
    for status, size in sorted(accepted("status, size", data_dir)):
        sizes[status].append(size)
    result = estimates.approx_size_quantiles(spark, data_dir).collect()
    assert {row.status: row.n_sizes for row in result} == {
        status: len(values) for status, values in sizes.items()
    }
    for status, n, *quantiles in result:
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(sizes[status], size) + 1
            max_rank = bisect.bisect_right(sizes[status], size)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )
