"""The nine standard traffic reports, computed individually or together in a single pass over the log.

Rejected lines are counted under their empty, ``Unknown`` or null values. To exclude them, use
:func:`~tallyworks.plans.weblog.parsing.accepted_requests` as the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, hour

from tallyworks.functions.clock import to_date, format_date
from tallyworks.operators.grouping import sum_aggregates
from tallyworks.operators.ranking import top_k
from tallyworks.plans.weblog.parsing import parse_strict, requests_with_status
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.sources.workspace import materialize

# SQL aggregate expression for each supported measure.
MEASURES = {
    "count": "count(*)",
    "totalSize": "sum(size)",
    "errors": "count_if(status = 404)",
}
LOW_CARDINALITY_KEYS = ("protocol", "status", "method", "date", "hour")


@dataclass(frozen=True)
class Report:
    """Report definition: group by ``key`` (a log field, ``date`` or ``hour``) and limit to the top ``keep`` groups."""

    name: str
    key: str
    measure: str = "count"
    keep: int | None = None


PROTOCOLS = Report("protocols", "protocol")
STATUSES = Report("statuses", "status")
METHODS = Report("methods", "method")
RESOURCE_BYTES = Report("resource_bytes", "resource", measure="totalSize", keep=1)
RESOURCE_HITS = Report("resource_hits", "resource", keep=1)
DAYS = Report("days", "date", keep=10)
HOSTS = Report("hosts", "host", keep=20)
HOURS = Report("hours", "hour", keep=10)
DAILY_404 = Report("daily_404", "date", measure="errors")
STANDARD_REPORTS = (
    PROTOCOLS,
    STATUSES,
    METHODS,
    RESOURCE_BYTES,
    RESOURCE_HITS,
    DAYS,
    HOSTS,
    HOURS,
    DAILY_404,
)


def traffic_report(log_df: DataFrame, report: Report) -> DataFrame:
    """Compute one report's key and measure from a parsed log, sorted by descending measure and then by key."""
    return rank_groups(aggregate_groups(log_df, report), report)


def traffic_reports(
    log_df: DataFrame, reports: Sequence[Report] = STANDARD_REPORTS
) -> dict[str, DataFrame]:
    """Return multiple reports keyed by name, reading, parsing and aggregating the log only once.

    The log is pre-aggregated over three grouping sets: host, resource, and all low-cardinality keys combined.
    Each report is then rolled up from those aggregates.
    """
    group_keys = ("host", "resource", *LOW_CARDINALITY_KEYS)
    grouped_df = (
        _with_date_and_hour(log_df)
        .groupingSets([["host"], ["resource"], LOW_CARDINALITY_KEYS], *group_keys)
        .agg(
            *(expr(f"grouping({key}) = 0 AS by_{key}") for key in group_keys),
            *map(_measure, MEASURES),
        )
    )
    grouped_df = materialize(grouped_df, "traffic-groups")

    def build_report(report: Report) -> DataFrame:
        return rank_groups(
            grouped_df.filter(f"by_{report.key}")
            .groupBy(report.key)
            .agg(*sum_aggregates(report.measure)),
            report,
        )

    return {report.name: build_report(report) for report in reports}


def aggregate_groups(log_df: DataFrame, report: Report) -> DataFrame:
    """Aggregate the report's measure by its key. Supports streaming DataFrames."""
    return _with_date_and_hour(log_df).groupBy(report.key).agg(_measure(report.measure))


def rank_groups(grouped_df: DataFrame, report: Report) -> DataFrame:
    """Format, sort and limit aggregated groups for the final report. Error reports omit groups with no errors."""
    grouped_df = grouped_df.select(report.key, report.measure)
    if report.key == "date":
        grouped_df = grouped_df.withColumn("date", format_date("date"))
    if report.measure == "errors":
        grouped_df = grouped_df.filter(col("errors") > 0)
    return top_k(grouped_df, [desc(report.measure), report.key], report.keep)


def _with_date_and_hour(log_df: DataFrame) -> DataFrame:
    return log_df.withColumns({"date": to_date("timestamp"), "hour": hour("timestamp")})


def _measure(name: str) -> Column:
    return expr(MEASURES[name]).alias(name)


def _report_on_archive(spark: SparkSession, data_dir: str, report: Report) -> DataFrame:
    return traffic_report(parse_strict(ACCESS_LOG.load(spark, data_dir)), report)


def log_protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per protocol."""
    return _report_on_archive(spark, data_dir, PROTOCOLS)


def log_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code, most frequent first."""
    return _report_on_archive(spark, data_dir, STATUSES)


def log_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP method, most frequent first."""
    return _report_on_archive(spark, data_dir, METHODS)


def log_top_resource_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource with the largest total response size."""
    return _report_on_archive(spark, data_dir, RESOURCE_BYTES)


def log_top_resource_by_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested resource."""
    return _report_on_archive(spark, data_dir, RESOURCE_HITS)


def log_busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 days by request count."""
    return _report_on_archive(spark, data_dir, DAYS)


def log_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most active client hosts."""
    return _report_on_archive(spark, data_dir, HOSTS)


def log_busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hours of the day by request count across all days."""
    return _report_on_archive(spark, data_dir, HOURS)


def log_daily_404_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses per day, highest count first."""
    return traffic_report(
        requests_with_status(ACCESS_LOG.load(spark, data_dir), 404), DAILY_404
    )


def log_daily_404_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily 404 counts with the columns renamed to ``day`` and ``count``."""
    return log_daily_404_errors(spark, data_dir).withColumnsRenamed(
        {"date": "day", "errors": "count"}
    )
