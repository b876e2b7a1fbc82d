import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, lag, last, lead, struct

from tallyworks.operators.sequences import (
    fill_forward,
    merge_intervals,
    rolling_counts,
    with_lag_and_lead,
)
from tests.builders import table
from tests.comparing import sort_rows, collect_sorted


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_lag_and_lead_match_window_functions_for_any_block_length(
    spark, as_if_large, block_length
):
    rng = random.Random(block_length)
    events = {
        (rng.choice("aab"), rng.randrange(-40, 40), rng.choice("xyz"))
        for _ in range(150)
    }
    df = table(
        spark, [*events, ("alone", 0, "x")], "key string, second int, page string"
    )
    window = Window.partitionBy("key").orderBy("second", "page")
    page_view = struct("second", "page")
    expected_df = df.select(
        "*", lag(page_view).over(window), lead(page_view).over(window)
    )
    block = floor(col("second") / block_length)
    assert collect_sorted(
        with_lag_and_lead(df, ["key"], ["second", "page"], block)
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_fill_forward_propagates_values_across_blocks(spark, as_if_large, block_length):
    rng = random.Random(block_length)
    events = [
        (key, second, second if rng.random() < 0.1 else None)
        for key in "ab"
        for second in range(-40, 40)
    ]
    df = table(spark, events, "key string, second int, value int")
    last_non_null = last("value", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("second")
    )
    filled_df = fill_forward(
        df, ["key"], ["second"], floor(col("second") / block_length), "value"
    )
    assert collect_sorted(filled_df) == collect_sorted(
        df.withColumn("value", last_non_null)
    )


def test_merge_intervals_matches_sequential_merge(spark, as_if_large):
    rng = random.Random(3)
    starts = [(rng.choice("ab"), rng.randrange(-900, 900)) for _ in range(200)]
    intervals = [
        (key, start, start + rng.choice([0, 0, 0, 4, 60]), 1) for key, start in starts
    ]
    expected = []
    for key, start, end, n in sorted(intervals):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 10:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + n
        else:
            expected.append([key, start, end, n])
    merged_df = merge_intervals(
        table(spark, intervals, "key string, start bigint, end bigint, n int"),
        ["key"],
        10,
        ["n"],
    )
    assert collect_sorted(merged_df) == sort_rows(expected)


def test_intervals_merge_when_gap_equals_max_gap(spark):
    intervals_df = table(
        spark,
        [("a", second, second) for second in (0, 10, 21)],
        "key string, start int, end int",
    )
    assert collect_sorted(merge_intervals(intervals_df, ["key"], 10, [])) == [
        ("a", 0, 10),
        ("a", 21, 21),
    ]


def test_rolling_counts_span_block_boundaries(spark, as_if_large):
    rng = random.Random(4)
    events = [(rng.choice("ab"), rng.randrange(-310, 310)) for _ in range(900)]
    expected = [
        (
            key,
            second,
            sum(
                other_key == key and second - 5 < time <= second
                for other_key, time in events
            ),
        )
        for key, second in set(events)
    ]
    counts_df = rolling_counts(
        table(spark, events, "key string, time bigint"), ["key"], col("time"), 5
    )
    assert collect_sorted(counts_df) == sort_rows(expected)
