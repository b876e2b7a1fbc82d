"""Data skew tests: a hot key with a third of the rows must not be processed by a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, concat_ws, expr, format_string, lag, lit, when

from tallyworks.jobs.census_validation import validate_lines
from tallyworks.operators import graphs, totals
from tallyworks.plans.census.revisions import revised_census
from tallyworks.plans.census.terms import COLUMNS, SECTION
from tallyworks.plans.weblog import (
    hosts,
    navigation,
    quality,
    resources,
    sessions,
    traffic,
)
from tallyworks.plans.weblog.associations import distinct_pages_per_visit
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.sources.workspace import materialize
from tests.builders import line
from tests.comparing import final_plan, shuffled_bytes_per_task

ROWS = 60_000
TASKS = 16

LOG_ANALYSES = {
    "broken link sources": navigation.broken_link_sources,
    "daily summary": traffic.daily_summary,
    "delivery audit": lambda requests_df: quality.delivery_audit(
        requests_df.select("log_file", "value")
    ),
    "directories": resources.directory_rollup,
    "host profiles": hosts.host_profiles,
    "page moves": navigation.count_page_transitions,
    "pages of visits": lambda requests_df: distinct_pages_per_visit(
        requests_df, timeout=60
    ),
    "peak rates": hosts.host_peak_rates,
    "sessions": sessions.sessions,
    "top resources": resources.top_resources_per_day,
}


@pytest.fixture
def skewed_log(spark, configure, as_if_large):
    """Return a one-day log where a third of the lines come from one proxy and another third are identical."""
    configure({"spark.sql.shuffle.partitions": str(TASKS)})
    template = line(
        host="%s", time="10/Mar/2024:%02d:%02d:%02d", resource="/%d/a.html", status="%d"
    )
    host = "if(id % 3 = 0, 'proxy', string(id))"
    status = "if(id % 5 = 0, 404, 200)"
    log_line = format_string(
        template,
        *map(expr, [host, "id % 7", "id div 7 % 60", "id div 420 % 60", "id", status]),
    )
    value = when(col("id") % 3 == 1, line()).otherwise(log_line)
    return spark.range(ROWS, numPartitions=4).select(
        lit("one.log").alias("log_file"), value.alias("value")
    )


@pytest.fixture
def skewed_census(spark, configure, as_if_large):
    """Return a census where a third of the rows share one key, with AQE size thresholds scaled down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    column_exprs = {
        SECTION: "if(id % 3 = 0, 0, id div 3)",
        "desc_distrito": "md5(string(id))",
        "desc_barrio": "'N'",
    }
    return spark.range(ROWS, numPartitions=8).selectExpr(
        *(f"{column_exprs.get(name, 1)} AS {name}" for name in COLUMNS)
    )


def shuffle_skew_ratio(result):
    shuffles = shuffled_bytes_per_task(result)
    return max(map(max, shuffles)) / (max(map(sum, shuffles)) / TASKS)


@pytest.mark.parametrize("name", LOG_ANALYSES)
def test_log_analyses_avoid_shuffle_skew(skewed_log, name):
    assert shuffle_skew_ratio(LOG_ANALYSES[name](timed_requests(skewed_log))) < 2


def test_naive_window_causes_shuffle_skew(skewed_log):
    previous_resource = lag("resource").over(
        Window.partitionBy("host").orderBy("timestamp")
    )
    assert shuffle_skew_ratio(timed_requests(skewed_log).select(previous_resource)) > 4


def test_revision_merge_uses_skew_join_for_hot_key(skewed_census):
    revisions_df = materialize(
        skewed_census.dropDuplicates([SECTION]).withColumn(
            "change_type", lit("delete")
        ),
        "winners",
    )
    assert "skew=true" in final_plan(revised_census(skewed_census, revisions_df))


def test_census_validation_uses_skew_join_for_hot_key(skewed_census):
    lines_df = materialize(
        skewed_census.select(concat_ws(";", *COLUMNS).alias("value")), "lines"
    )
    assert "skew=true" in final_plan(validate_lines(lines_df))


@pytest.mark.parametrize("algorithm", ["page rank", "hop distances"])
def test_high_degree_hub_is_split_across_tasks(
    spark, configure, as_if_large, monkeypatch, algorithm
):
    configure(
        {
            "spark.sql.shuffle.partitions": str(TASKS),
            "spark.sql.files.minPartitionNum": "32",
        }
    )
    monkeypatch.setattr(graphs, "LINKS_PER_PIECE", 200)
    monkeypatch.setattr(totals, "ROWS_PER_PIECE", 200)
    intermediate_dfs = []

    def record_and_materialize(df, purpose):
        intermediate_dfs.append(df)
        return materialize(df, purpose)

    monkeypatch.setattr(graphs, "materialize", record_and_materialize)
    endpoint_exprs = [
        "if(id % 3 = 0, 'hub', md5(string(id div 3))) AS source",
        "if(id % 3 = 1, 'hub', md5(string(id div 2))) AS target",
    ]
    edges_df = spark.range(ROWS, numPartitions=32).selectExpr(
        *endpoint_exprs, "1 AS weight"
    )
    result_df = (
        graphs.page_rank(edges_df, iterations=1)
        if algorithm == "page rank"
        else graphs.hop_distances(edges_df, "hub")
    )
    assert not any(
        "ShuffledHashJoin" in final_plan(df)
        for df in [*intermediate_dfs[:4], result_df]
    )
    # Without splitting the hub, one task would receive over five times the average load.
    assert max(map(shuffle_skew_ratio, [*intermediate_dfs[1:4], result_df])) < 2.5
