import datetime
import itertools

import pytest

from tallyworks.functions.text import NUMBER_PATTERNS
from tallyworks.operators.profiling import profile_columns
from tallyworks.sources.delimited import (
    Dialect,
    UnusableHeaderError,
    infer_types,
    read_delimited,
    split_fields,
)
from tests.builders import table
from tests.comparing import final_plan, collect_sorted


def test_quoted_empty_field_is_zero_and_unquoted_is_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text('N;NAME\n"";""\n;\n\n"7";" a;b "\n')
    (tmp_path / "b.csv").write_text("N;NAME\nseven;c;extra\nN;NAME\n8\n")
    df = read_delimited(spark, str(tmp_path), "n int, name string")
    assert collect_sorted(df) == [
        (None, None),
        (None, "c"),
        (0, "0"),
        (7, " a;b "),
        (8, None),
    ]


def test_split_fields_handles_all_edge_case_combinations(spark):
    texts = ["", " ", "a", "\t", "\x00", "#", "\x1a", "\x85", "\uffff"]
    fields = [(f'"{text}"', text or "0") for text in [*texts, ";"]] + [
        (text, text or None) for text in texts
    ]
    expected = {"a;b" + ";" * 30_000: ("a", "b", True)}
    for num_fields in (1, 2, 3):
        for raw_fields, values in (
            zip(*combination)
            for combination in itertools.product(fields, repeat=num_fields)
        ):
            expected[";".join(raw_fields)] = (*(*values, None)[:2], num_fields != 2)
    del expected[""]
    split_df = split_fields(
        table(spark, [(line,) for line in expected], "value string"),
        ["first", "second"],
    )
    assert {row.value: row[1:] for row in split_df.collect()} == expected


def test_types_are_inferred_from_every_value(spark, tmp_path):
    header = 'small;large;"a.b";label;unused\n'
    (tmp_path / "a.csv").write_text(header + '"007";1;1;1;\n' * 2000)
    (tmp_path / "b.csv").write_text(header + '"";7000000000;2.5;"110+";\n')
    df = read_delimited(spark, str(tmp_path))
    assert dict(df.dtypes) == {
        "small": "int",
        "large": "bigint",
        "a.b": "double",
        "label": "string",
        "unused": "string",
    }
    assert collect_sorted(df.distinct()) == [
        (0, 7_000_000_000, 2.5, "110+", None),
        (7, 1, 1.0, "1", None),
    ]


def test_type_inference_distinguishes_similar_looking_values(spark):
    # Synthetic values: most have the same length as a date, timestamp or boolean literal.
    examples = {
        "int": ["2147483647", "-2147483648", "0000000000000000007", "+123"],
        "bigint": ["2147483648", "9223372036854775807"],
        "double": ["9223372036854775808", "2024.03e10", "1e-5"],
        "boolean": ["tRue", "FALSE"],
        "date": ["2024-02-29"],
        "timestamp_ntz": ["2024-03-10 02:30:00"],
        "string": [
            "2023-02-29",
            "0000-01-01",
            "2024-03-10T02:30:00",
            "2024-03-10 25:00:00",
            "true ",
            " 7",
            "",
            None,
        ],
    }
    dtypes, values = zip(
        *((dtype, value) for dtype, values in examples.items() for value in values)
    )
    schema = ", ".join(f"c{index} string" for index in range(len(values)))
    df = table(spark, [values, [None] * len(values), values], schema)

    def infer_dtypes(*args):
        return [dtype for _, _, dtype in collect_sorted(infer_types(*args))]

    assert infer_dtypes(df) == list(dtypes)
    assert infer_dtypes(df, ["int", "bigint"]) == [
        dtype if dtype in ("int", "bigint") else "string" for dtype in dtypes
    ]
    assert infer_dtypes(df, ["double"]) == [
        "double" if dtype in NUMBER_PATTERNS else "string" for dtype in dtypes
    ]
    assert infer_dtypes(df, ["date"]) == [
        dtype if dtype == "date" else "string" for dtype in dtypes
    ]
    assert (
        infer_dtypes(df, ["string"])
        == infer_dtypes(df.limit(0))
        == ["string"] * len(dtypes)
    )


def test_type_inference_only_evaluates_patterns_for_candidate_types(spark):
    plan = final_plan(
        infer_types(table(spark, [("1",)], "n string"), ["int", "bigint"])
    )
    assert "[0-9]+" in plan
    assert not any(pattern in plan for pattern in ("[eE]", "true|false", "(?!0000)"))


def test_reads_custom_dialect(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "name|day\n'VICÁL|VARO'|2024-03-10\n''|soon\n".encode("latin-1")
    )
    dialect = Dialect(sep="|", quote="'", empty_value="?", encoding="ISO-8859-1")
    df = read_delimited(spark, str(tmp_path), "name string, day date", dialect)
    assert collect_sorted(df) == [
        ("?", None),
        ("VICÁL|VARO", datetime.date(2024, 3, 10)),
    ]


def test_schema_inference_requires_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n")
    with pytest.raises(ValueError, match="No header"):
        read_delimited(spark, str(tmp_path))


def test_quoted_field_can_contain_any_number_of_delimiters(spark, tmp_path):
    delimiters = ";" * 20_001
    (tmp_path / "a.csv").write_text(f'"a;b";"say ""c""";n\n1;"{delimiters}";7\n')
    df = read_delimited(spark, str(tmp_path))
    assert (df.columns, df.collect()) == (["a;b", 'say "c"', "n"], [(1, delimiters, 7)])


@pytest.mark.parametrize("split_bytes", ["6", "1m"])
@pytest.mark.parametrize("place", [0, 1, 8])
def test_byte_order_mark_after_start_of_file_is_treated_as_data(
    spark, tmp_path, configure, place, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = ["1;x"] * 8
    lines.insert(place, "\ufeff2;y")
    (tmp_path / "a.csv").write_text("\n".join(["\ufeffn;t", *lines]), encoding="utf-8")
    assert read_delimited(spark, str(tmp_path)).dtypes == [
        ("n", "string"),
        ("t", "string"),
    ]
    assert (
        collect_sorted(read_delimited(spark, str(tmp_path), "n int, t string"))
        == [(None, "y")] + [(1, "x")] * 8
    )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("N;NAME\n1;a\n")
    (tmp_path / "b.csv").write_text('"name";extra;"n";;\nb;x;2;y\n')
    df = read_delimited(spark, str(tmp_path))
    assert df.columns == ["N", "NAME", "extra", "_4", "_5"]
    assert collect_sorted(df) == [(1, "a", None, None, None), (2, "b", "x", "y", None)]
    for header in ("name", "n;name;N"):
        (tmp_path / "c.csv").write_text(header)
        with pytest.raises(UnusableHeaderError, match=r"c\.csv lacks or repeats n$"):
            read_delimited(spark, str(tmp_path), "n int, name string")


def test_dates_timestamps_and_booleans_are_inferred_and_profiled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "day;time;truth;n;unreal;mixed;none\n"
        "2024-03-10;2024-03-10 02:30:00;TRUE;9;2024-02-30;2024-03-10;\n"
        "1999-12-31;;false;010;2024-02-29;2024-03-10 02:30:00;\n"
        "2024-03-10;;True;10;;;\n"
    )
    assert collect_sorted(profile_columns(read_delimited(spark, str(tmp_path)))) == [
        (1, "day", "date", 0, 3, 2, "1999-12-31", "2024-03-10"),
        (
            2,
            "time",
            "timestamp_ntz",
            2,
            1,
            1,
            "2024-03-10 02:30:00",
            "2024-03-10 02:30:00",
        ),
        (3, "truth", "boolean", 0, 3, 2, "false", "true"),
        (4, "n", "int", 0, 3, 2, "9", "10"),
        (5, "unreal", "string", 1, 2, 2, "2024-02-29", "2024-02-30"),
        (6, "mixed", "string", 1, 2, 2, "2024-03-10", "2024-03-10 02:30:00"),
        (7, "none", "string", 3, 0, 0, None, None),
    ]
