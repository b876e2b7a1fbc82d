"""Test data builders. All hosts, names and malformed lines are synthetic."""

import datetime
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.census.register import HEADER
from tallyworks.sources.tables import (
    ACCESS_LOG,
    CENSUS,
    CENSUS_LINES,
    CENSUS_REVISIONS,
    HOST_LABELS,
    Table,
)

START = datetime.datetime(2024, 3, 10)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(offset_seconds: int) -> datetime.datetime:
    """Return a timestamp offset from the midnight before daylight saving begins in the test session's time zone."""
    return START + datetime.timedelta(seconds=offset_seconds)


def line(
    offset_seconds: int = 0,
    host: str = "a.example",
    resource: str = "/",
    status: int | str = 200,
    size: int | str = 10,
    method: str = "GET",
    protocol: str = "HTTP/1.0",
    time: str | None = None,
) -> str:
    time = time or timestamp_at(offset_seconds).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{host} - - [{time} -0400] "{method} {resource} {protocol}" {status} {size}'


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def log_rows(
    values: Iterable[str], log_file: str = "access-2024-03-10.log", first_id: int = 0
) -> list[tuple]:
    return [
        (line_id, log_file, value) for line_id, value in enumerate(values, first_id)
    ]


def log(spark: SparkSession, values: Iterable[str], **row_options) -> DataFrame:
    return table(spark, log_rows(values, **row_options), ACCESS_LOG.schema)


def write_data_folder(
    folder: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    for source in (ACCESS_LOG, HOST_LABELS, CENSUS, CENSUS_LINES, CENSUS_REVISIONS):
        pq.write_table(
            arrow_table(rows_by_table.get(source, []), source.schema),
            folder / f"{source.name}.parquet",
        )
    return str(folder)


def dirty_tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate small input tables with many ties, duplicates, nulls and malformed records."""
    rng = random.Random(seed)
    files = ["access-2024-03-09.log", "access-2024-03-11.log", "access-2024-03-25.log"]
    files += ["access-2024-02-30.log", "access-2024-3-1.log", "", "zz/ñ.log"]
    lines = [dirty_line(rng) for _ in range(1500)]
    lines += rng.choices(lines, k=100) + [line(5, resource="/a.html")] * 700
    rng.shuffle(lines)

    census = [_dirty_census_row(rng) for _ in range(500)]
    register_lines = [_dirty_register_line(rng) for _ in range(500)]
    register_lines += [
        HEADER,
        HEADER,
        "",
        "   ",
        "\t",
        ";;;;;;;;",
        "#1;a",
        HEADER.lower(),
    ] + register_lines[:30]
    rng.shuffle(register_lines)
    change_types = ["upsert"] * 5 + ["delete", "delete", "UPSERT", "merge", None]
    revisions = [
        (
            revision_id,
            timestamp_at(rng.randrange(4)),
            rng.choice(change_types),
            *_dirty_census_row(rng),
        )
        for revision_id in range(-20, 180)
    ]
    return {
        ACCESS_LOG: [
            (3 * index - 50, rng.choice(files), value)
            for index, value in enumerate(lines)
        ],
        HOST_LABELS: [
            ("a.example", True, timestamp_at(0)),
            ("A.example", False, timestamp_at(0)),
            ("absent", None, timestamp_at(0)),
        ],
        CENSUS: census + census[:40],
        CENSUS_LINES: [
            (index, f"part-{index % 3}.csv", value)
            for index, value in enumerate(register_lines)
        ],
        CENSUS_REVISIONS: revisions + revisions[:20],
    }


def dirty_line(rng: random.Random) -> str:
    """Generate a log line with edge-case field values, deliberately corrupted with probability 1/3."""
    hosts = ["a.example"] * 4 + [
        "A.example",
        "10.0.0.1",
        "#b",
        '"q"',
        "ñ\xa0",
        "\ufeffc",
        "ｗ",
        "🐙",
        "\\N",
    ]
    resources = [
        "/",
        "/",
        "/a.html",
        "/a/",
        "/a/b.htm?x=/y/",
        "/a//b/",
        "/A.HTML",
        "/a/b.gif",
        "?/",
        "a/",
        "/c/",
    ]
    resources += [
        '/q"r,s\\',
        "/🐙.html",
        "/ｗ.html",
        "404",
        '/x"',
        "/\u2028/",
        "/" + "x" * 9000,
        "/a.b.ninechars",
    ]
    times = [
        "30/Feb/2024:10:00:00",
        "29/fEB/2024:23:59:59",
        "10/Mar/2024:24:00:00",
        "10/Mar/2024:10:00:60",
    ]
    times += [
        "1/Mar/2024:10:00:00",
        "10/Anf/2024:10:00:00",
        "10/March/2024:10:00:00",
        "10/Mar/2024:10:00",
    ]
    times += [
        "31/Dec/1969:23:59:59",
        "10/Oct/1582:12:00:00",
        "10/Mar/0000:10:00:00",
        "10/Mar/2024:10:00:00:1",
    ]
    sizes = [
        0,
        7,
        7,
        120,
        "-",
        -1,
        "+5",
        "007",
        "12.5",
        "9k",
        2**31 - 1,
        2**31,
        -(2**31),
        "٣",
        "1\x01",
        "1\x85",
    ]
    offset_seconds = rng.choice([900, 60, 1, 86400]) * rng.randrange(
        -5, 22
    ) + rng.choice([0, 0, 0, 1, 59, 7200])
    text = line(
        offset_seconds,
        rng.choice(hosts),
        rng.choice(resources),
        rng.choice([200] * 8 + [304, 404, 404, 302, 500, 599, 600, 100, "099", "20"]),
        rng.choice(sizes),
        rng.choice(["GET"] * 9 + ["get", "HEAD", "Unknown", '"']),
        rng.choice(
            ["HTTP/1.0"] * 5 + ["HTTP/V1.0", "http/1.1", "HTTP/", 'HTTP/"1"', "HTTP"]
        ),
        rng.choice(times) if rng.random() < 0.1 else None,
    )
    if rng.random() > 1 / 3:
        return text
    split_at = rng.randrange(len(text))
    noise = rng.choice(
        [
            " ",
            "\t",
            "\x0b",
            "\x0c",
            '"',
            '" ',
            "\x00",
            "\x1f",
            "\x85",
            ",",
            "\\",
            " 123 ",
        ]
    )
    return rng.choice(
        [text[:split_at] + noise + text[split_at:]] * 4
        + [
            text[:split_at],
            text[split_at:],
            text + noise,
            text + text,
            text.replace(" -04", "\x0b-04"),
            "",
            "  ",
        ]
        + [text.replace("-04", "+04"), text.replace(" -04", "\t-04"), noise]
    )


def _dirty_census_row(rng: random.Random) -> tuple:
    districts = [
        "CENTRO  ",
        " CENTRO",
        "RETIRO",
        "BARAJAS ",
        "Centro",
        "CENTRO\t",
        "ALMIZARI\u0301",
        " ",
        None,
    ]
    neighbourhoods = ["A  ", "A", "B; C, D", "E/F: %41=", "0", "Ñ\xa0", "", None]
    ages = [0, 0, 1, 1, 2, 15, 16, 17, 49, 50, 64, 65, 99, 100, 104, 120, 121, -1, None]
    counts = [0, 0, 1, 2, 3, 5, 40, -1, None]
    section = rng.choice([7_000_000_001] * 6 + list(range(-1, 14)))
    return (
        section,
        rng.choice(districts),
        rng.choice([1, 2, None]),
        rng.choice(neighbourhoods),
        rng.choice(ages),
        *(
            2**31 - 1 if section == 13 else 0 if section == 12 else rng.choice(counts)
            for _ in range(4)
        ),
    )


def _dirty_register_line(rng: random.Random) -> str:
    def format_field(value: object) -> str:
        if rng.random() < 0.03:
            return rng.choice(
                ['"110+ "', '" 3"', "+4", '"007"', "1.0", "٣", '""', " ", str(2**31)]
            )
        if value is None:
            return ""
        if isinstance(value, int) and rng.random() < 0.2:
            return str(value)
        return f'"{value or ""}"'

    fields = [format_field(value) for value in _dirty_census_row(rng)]
    return ";".join(
        rng.choice(
            [fields] * 8 + [fields[:5], fields[:8], [*fields, ""], [*fields, '"x; y"']]
        )
    )
