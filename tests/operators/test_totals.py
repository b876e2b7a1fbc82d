import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tallyworks.operators import totals
from tallyworks.operators.totals import (
    join_group_totals,
    subtotals_by,
    with_group_totals,
)
from tallyworks.sources.workspace import materialize
from tests.builders import table
from tests.comparing import final_plan, collect_sorted

ROWS = [
    ("x", "a", 1),
    ("x", "a", 1),
    ("y", "a", 5),
    (None, "a", None),
    ("x", None, 7),
    ("x", "", 2),
]
SCHEMA = "district string, name string, n int"


def test_full_key_join_drops_rows_with_a_null_key(spark):
    joined_df = join_group_totals(
        table(spark, ROWS, SCHEMA), ["district", "name"], {"total": F.sum("n")}
    )
    assert collect_sorted(joined_df) == [
        ("x", "", 2, 2),
        ("x", "a", 1, 2),
        ("x", "a", 1, 2),
        ("y", "a", 5, 5),
    ]


@pytest.mark.parametrize("rows_per_piece", [1, 1000])
def test_partial_key_join_repeats_rows_for_each_matching_group(
    spark, monkeypatch, rows_per_piece
):
    monkeypatch.setattr(totals, "ROWS_PER_PIECE", rows_per_piece)
    joined_df = join_group_totals(
        table(spark, ROWS, SCHEMA),
        ["district", "name"],
        {"total": F.sum("n")},
        ["name"],
    )
    assert joined_df.columns == ["district", "name", "n", "district_group", "total"]
    assert joined_df.count() == 4 * 3 + 1
    assert [row[3:] for row in collect_sorted(joined_df.filter("n = 5"))] == [
        (None, None),
        ("x", 2),
        ("y", 5),
    ]


@pytest.mark.parametrize("split_keys", [2, 1000])
def test_group_totals_match_window_sum_for_any_number_of_split_keys(
    spark, monkeypatch, as_if_large, split_keys
):
    monkeypatch.setattr(totals, "ROWS_PER_PIECE", 7)
    monkeypatch.setattr(totals, "MAX_SPLIT_KEYS", split_keys)
    df = spark.range(600, numPartitions=9).selectExpr(
        "nullif(id % 3, 0) a", "nullif(id * id % 7, 1) b", "id"
    )
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("a", "b")))
    assert collect_sorted(
        with_group_totals(df, ["a", "b"], {"total": F.sum("id")})
    ) == collect_sorted(expected_df)


def test_join_spreads_duplicate_rows_across_tasks(spark, configure, as_if_large):
    configure({"spark.sql.shuffle.partitions": "32"})
    duplicates_df = spark.range(400_000, numPartitions=32).select(
        (col("id") * 0).alias("key")
    )
    joined_df = with_group_totals(duplicates_df, ["key"], {"rows": count("*")})
    task_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task", "rows")
        .count()
        .collect()
    )
    assert (
        {row.rows for row in task_counts}
        == {sum(row["count"] for row in task_counts)}
        == {400_000}
    )
    assert max(row["count"] for row in task_counts) <= 400_000 / 6


@pytest.mark.parametrize("join", [with_group_totals, join_group_totals])
def test_large_groups_are_not_shuffled_when_subtotals_can_be_broadcast(
    spark, configure, monkeypatch, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    monkeypatch.setattr(totals, "ROWS_PER_PIECE", 7)
    df = materialize(spark.range(2000).selectExpr("id % 100 AS key", "id"), "rows")
    subtotals_df = materialize(subtotals_by(df, ["key"], ["id"]), "subtotals")
    assert "hashpartitioning(_key" not in final_plan(
        join(df, ["key"], {"total": F.sum("id")}, subtotals=subtotals_df)
    )


def test_large_group_is_split_when_subtotals_cannot_be_broadcast(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "32"})
    duplicates_df = spark.range(400_000, numPartitions=32).selectExpr(
        "id * 0 AS key", "1 AS n"
    )
    joined_df = with_group_totals(
        duplicates_df,
        ["key"],
        {"total": F.sum("n")},
        subtotals_by(duplicates_df, ["key"], ["n"]),
    )
    task_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task", "total")
        .count()
        .collect()
    )
    assert (
        {row.total for row in task_counts}
        == {sum(row["count"] for row in task_counts)}
        == {400_000}
    )
    assert max(row["count"] for row in task_counts) <= 400_000 / 6
