import pytest

from tallyworks.operators.pivots import pivot_sum, with_row_percentages
from tests.builders import table
from tests.comparing import collect_sorted

SCHEMA = "age string, district string, n int"


def test_explicit_pivot_values_filter_rows_and_always_produce_columns(spark):
    df = table(
        spark,
        [("9", "A", 1), ("9", "A", 2), ("110+", "B", None), ("5", "other", 4)],
        SCHEMA,
    )
    pivot_df = pivot_sum(df, "age", "district", "n", ["B", "A", "absent"])
    assert pivot_df.columns == ["age", "B", "A", "absent"]
    assert pivot_df.collect() == [("110+", None, None, None), ("9", None, 3, None)]


def test_inferred_pivot_values_get_unique_valid_column_names(spark, tmp_path):
    districts = [None, "", "AGE", "CENTRO", "Centro", "a.b`", "null"]
    pivot_df = pivot_sum(
        table(spark, [("1", d, n) for n, d in enumerate(districts)], SCHEMA),
        "age",
        "district",
        "n",
    )
    assert pivot_df.columns == [
        "age",
        "(missing)",
        "(blank)",
        "AGE (2)",
        "CENTRO",
        "Centro (2)",
        "a.b`",
        "null",
    ]
    pivot_df.write.parquet(str(tmp_path / "pivot"))
    assert spark.read.parquet(str(tmp_path / "pivot")).collect() == [("1", *range(7))]


def test_pivot_of_empty_input_has_only_grouping_column(spark):
    pivot_df = pivot_sum(table(spark, [], SCHEMA), "age", "district", "n")
    assert (pivot_df.columns, pivot_df.collect()) == (["age"], [])


def test_too_many_pivot_values_raise_instead_of_truncating(spark, configure):
    configure({"spark.sql.pivotMaxValues": "2"})
    with pytest.raises(ValueError, match="more values"):
        pivot_sum(
            table(spark, [("1", district, 1) for district in "abc"], SCHEMA),
            "age",
            "district",
            "n",
        )


def test_percentages_round_half_up_and_are_null_for_zero_or_null_total(spark):
    df = table(spark, [(1, 799), (0, 0), (None, 4), (3, -3)], "a int, b int")
    assert collect_sorted(with_row_percentages(df, ["a", "b"], "pct_")) == [
        (None, 4, None, None),
        (0, 0, None, None),
        (1, 799, 0.13, 99.88),
        (3, -3, None, None),
    ]
