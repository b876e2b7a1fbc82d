"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from tallyworks.catalog import get_named_queries
from tests.comparing import final_plan

QUERIES = get_named_queries()

# Maximum number of (scans, shuffles) allowed for each query.
BUDGETS = {
    "approx_daily_hosts": (1, 2),
    "approx_heavy_resources": (1, 2),
    "approx_size_quantiles": (1, 1),
    "census_age_indicators": (1, 2),
    "census_area_rollup": (1, 2),
    "census_cell_changes": (2, 1),
    "census_population_projection": (2, 2),
    "census_top_foreign_sections": (1, 3),
    "census_trim_names": (1, 0),
    "log_broken_links": (1, 2),
    "log_daily_summary": (1, 3),
    "log_directory_rollup": (1, 2),
    "log_entry_exit_pages": (1, 4),
    "log_host_peak_rate": (1, 3),
    "log_host_profiles": (1, 2),
    "log_outage_gaps": (1, 3),
    "log_parse_strict": (1, 0),
    "log_sessions": (1, 2),
    "log_top_hosts": (1, 1),
    "log_top_resources_per_day": (1, 3),
}


@pytest.mark.parametrize("name", BUDGETS)
def test_query_runs_in_jvm_within_scan_and_shuffle_budget(spark, small_dir, name):
    plan = final_plan(QUERIES[name](spark, small_dir))
    max_scans, max_shuffles = BUDGETS[name]
    assert 1 <= plan.count("FileScan") <= max_scans
    assert plan.count("- Exchange ") <= max_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["log_parse_strict", "log_daily_404_errors", "log_sessions"]
)
def test_parsing_regex_is_evaluated_once_regardless_of_filters(spark, small_dir, name):
    assert final_plan(QUERIES[name](spark, small_dir)).count("regexp_extract(") == 1


def test_top_hosts_prunes_unused_columns_and_avoids_global_sort(spark, small_dir):
    plan = final_plan(QUERIES["log_top_hosts"](spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "timestamp_ntz" not in plan


def test_group_total_join_does_not_shuffle_census_rows(spark, small_dir):
    plan = final_plan(QUERIES["census_rows_with_group_total"](spark, small_dir))
    assert "hashpartitioning(_key" not in plan
    assert "Window" not in plan


def test_delivery_audit_does_not_sort_or_shuffle_raw_lines(
    spark, small_dir, as_if_large
):
    plan = final_plan(QUERIES["log_delivery_audit"](spark, small_dir))
    assert not re.search(r"(Sort|Exchange).*value#|SortAggregate", plan)
    assert plan.count("sha2(") == 1


@pytest.mark.parametrize(
    "name", ["log_ingest_with_quarantine", "log_requests_with_host_totals"]
)
def test_log_with_host_skew_is_parsed_once_across_all_query_jobs(
    spark, large_dir, name
):
    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = get_executions().last().executionId()
    QUERIES[name](spark, large_dir).write.format("noop").mode("append").save()
    query_executions = get_executions().takeRight(
        get_executions().last().executionId() - baseline_id
    )
    plans = [
        query_executions.apply(index).physicalPlanDescription()
        for index in range(query_executions.size())
    ]
    (parsing_plan,) = (plan for plan in plans if "regexp_extract(" in plan)
    assert (
        parsing_plan.split("\n\n")[0].split("== Initial Plan ==")[0].count("Generate")
        == 1
    )
