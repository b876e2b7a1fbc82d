"""Export the leniently parsed log as CSV for tools that cannot read raw log lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.weblog.parsing import (
    FIELDS,
    FIELDS_SCHEMA,
    TEXT_FIELDS,
    parse_lenient,
)
from tallyworks.plans.weblog.reports import PROTOCOLS, traffic_report
from tallyworks.sources.files import read_csv, read_lines, write_csv
from tallyworks.sources.replay import restore_text_files
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.sources.workspace import new_scratch_path


def export_log(lines: DataFrame, output_dir: str) -> None:
    """Parse every line leniently and write the fields as CSV with a header. ``output_dir`` must not exist."""
    write_csv(parse_lenient(lines).select(*FIELDS), output_dir)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, restoring the rows exactly as they were parsed.

    The lenient parser never returns null strings, so empty text fields can be restored as empty strings.
    This avoids a null sentinel, which could collide with a real resource name.
    """
    return read_csv(spark, path, FIELDS_SCHEMA).fillna("", TEXT_FIELDS)


def export_log_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Export a directory of log files as CSV and return request counts per protocol."""
    lines = read_lines(spark, input_dir)
    export_log(lines, output_dir)
    return traffic_report(parse_lenient(lines), PROTOCOLS)


def log_lenient_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log files as CSV and return request counts per protocol, including malformed lines."""
    log_dir = restore_text_files(ACCESS_LOG.load(spark, data_dir))
    return export_log_files(spark, log_dir, new_scratch_path(spark, "log-export"))


def log_export_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the leniently parsed log as CSV and read it back."""
    output_dir = new_scratch_path(spark, "log-export")
    export_log(ACCESS_LOG.load(spark, data_dir), output_dir)
    return read_export(spark, output_dir)
