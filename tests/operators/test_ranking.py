import itertools
import random

from pyspark.sql.functions import col, desc, lit

from tallyworks.operators.ranking import top_k, top_k_per_group, with_running_totals
from tests.builders import table
from tests.comparing import final_plan, sort_rows, collect_sorted


def test_top_k_sorts_nulls_last_when_descending_and_first_when_ascending(spark):
    df = table(
        spark, [("b", 2), ("c", None), (None, 2), ("a", 1)], "name string, n int"
    )
    order_by = [desc("n"), "name"]
    assert [row.name for row in top_k(df, order_by, None).collect()] == [
        None,
        "b",
        "a",
        "c",
    ]
    assert [row.name for row in top_k(df, order_by, 2).collect()] == [None, "b"]


def test_top_k_per_group_applies_group_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], [desc("id")], 2
    )
    assert collect_sorted(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in final_plan(top_df)


def test_running_totals_continue_across_partitions_and_reset_per_group(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "11"})
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.choice([0, 0, 0, 3, 8]))
        for n in range(300)
    ]
    expected = []
    for group in ("a", "b", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        running_totals = list(itertools.accumulate(row[2] for row in group_rows))
        expected += [
            (row[1], i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(group_rows)
        ]

    amounts = {"position": lit(1), "running": col("amount")}
    order_by = [desc("amount"), "n"]
    result_df = with_running_totals(
        table(spark, rows, "g string, n int, amount int"),
        order_by,
        amounts,
        within=["g"],
    )
    assert collect_sorted(
        result_df.select("n", "position", "running", "running_overall")
    ) == sort_rows(expected)
