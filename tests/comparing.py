"""Helpers for comparing Spark results with DuckDB and inspecting query plans and task metrics."""

import json
import math
import tempfile
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import TypeVar

import duckdb
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

INPUT_TABLES = (
    "access_log",
    "host_labels",
    "census",
    "census_lines",
    "census_revisions",
)
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def duckdb_rows(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.execute(statement).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first. Floats may be inexact, so they only break ties."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_keys + [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_same_rows(
    actual: Sequence[Sequence], expected: Sequence[Sequence], ordered: bool = False
) -> None:
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{tuple(actual_row)} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, statement: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    duckdb_schema = duckdb_rows(f"DESCRIBE (\n{statement})", data_dir)
    assert result.dtypes == [
        (name, SPARK_TYPES[dtype]) for name, dtype, *_ in duckdb_schema
    ]
    assert_same_rows(result.collect(), duckdb_rows(statement, data_dir), ordered)


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes_per_task(df: DataFrame) -> list[list[int]]:
    """Run the query and return the partition sizes, in bytes, of each shuffle."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    shuffles = []
    nodes = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            shuffles.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffles


def write_task_metrics(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Run the job and return its result with (rows written, peak execution memory) for each task that wrote rows."""
    result, tasks = task_metrics(spark, job)
    metrics = [
        (task["Output Metrics"]["Records Written"], task["Peak Execution Memory"])
        for task in tasks
    ]
    return result, [(rows, memory) for rows, memory in metrics if rows]


def count_scanned_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run the job, collect its result and return the total number of rows read by all scans."""
    _, tasks = task_metrics(spark, lambda: job().collect())
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def task_metrics(
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, list[dict]]:
    """Run the job and return its result with the per-task metrics from Spark's event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), log_uri, conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            result = job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "job").read_bytes().splitlines())
    return result, [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
