import functools

import pytest

from tallyworks.operators.profiling import profile_columns, materialize_and_profile
from tallyworks.sources.delimited import read_delimited
from tests.builders import table
from tests.comparing import collect_sorted, count_scanned_rows


@pytest.fixture(
    params=[
        profile_columns,
        functools.partial(materialize_and_profile, purpose="rows"),
    ],
    ids=["as_is", "stored"],
)
def profile(request):
    return request.param


def test_source_and_materialized_table_are_each_scanned_once(spark):
    assert (
        count_scanned_rows(
            spark, lambda: materialize_and_profile(spark.range(100), "rows")
        )
        == 100 + 100
    )


def test_profile_counts_nulls_empty_strings_and_duplicates(spark, as_if_large, profile):
    rows = [
        ("", 10, 0.0, None),
        (None, 9, -0.0, None),
        ("b", -1, float("nan"), None),
        ("B", None, -1e300, None),
    ]
    assert collect_sorted(
        profile(
            table(spark, rows * 2, "text string, count bigint, pos double, none int")
        )
    ) == [
        (1, "text", "string", 2, 6, 3, "", "b"),
        (2, "count", "bigint", 2, 6, 3, "-1", "10"),
        (3, "pos", "double", 0, 8, 4, "-1.0E300", "NaN"),
        (4, "none", "int", 8, 0, 0, None, None),
    ]


def test_profile_of_empty_input_includes_every_column(spark, tmp_path, profile):
    (tmp_path / "a.csv").write_text("a;b\n")
    for df in (
        table(spark, [], "a string, b string"),
        read_delimited(spark, str(tmp_path)),
    ):
        assert collect_sorted(profile(df)) == [
            (1, "a", "string", 0, 0, 0, None, None),
            (2, "b", "string", 0, 0, 0, None, None),
        ]


def test_min_and_max_use_native_type_ordering(spark, profile):
    # Daylight saving time ends between these two timestamps in the session time zone.
    df = spark.sql(
        "VALUES (array(9), TIMESTAMP '2024-11-03 05:45:00Z', 9.5), (array(10), TIMESTAMP '2024-11-03 06:15:00Z', 10.0)"
    )
    assert collect_sorted(profile(df.toDF("list", "instant", "a.b"))) == [
        (1, "list", "array<int>", 0, 2, 2, "[9]", "[10]"),
        (
            2,
            "instant",
            "timestamp",
            0,
            2,
            2,
            "2024-11-03 01:45:00",
            "2024-11-03 01:15:00",
        ),
        (3, "a.b", "decimal(3,1)", 0, 2, 2, "9.5", "10.0"),
    ]
