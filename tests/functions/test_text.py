import pytest
from pyspark.sql.functions import col

from tallyworks.functions.text import try_cast_text, default_if_empty, recode, to_number
from tests.builders import table


def evaluate(spark, expression, texts):
    return dict(
        table(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_accepts_only_plain_integers_in_range(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "0": 0,
        "+5": 5,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid = dict.fromkeys(
        [None, "", "-", " 1", "1\x01", "1\n", "12.5", "1e3", "1d", "٣", "2147483648"]
    )
    assert evaluate(spark, to_number(col("text")), valid | invalid) == valid | invalid


def test_double_cast_rejects_nan_infinity_and_type_suffixes(spark):
    expected = {
        "1.5": 1.5,
        "-.5e1": -5.0,
        "3.": 3.0,
        "NaN": None,
        "Infinity": None,
        "1d": None,
    }
    assert evaluate(spark, try_cast_text(col("text"), "double"), expected) == expected


def test_recode_replaces_exact_matches_once(spark):
    expected = {"a": "b", "b": "c", "A": "A", None: None}
    assert (
        evaluate(spark, recode(col("text"), {"a": "b", "b": "c"}), expected) == expected
    )


def test_default_replaces_only_empty_strings(spark):
    expected = {"": "none", " ": " ", None: None}
    assert evaluate(spark, default_if_empty(col("text"), "none"), expected) == expected
