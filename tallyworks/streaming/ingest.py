"""Streaming ingestion of log lines into a parsed table partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.clock import format_date
from tallyworks.plans.weblog.parsing import FIELDS, FIELDS_SCHEMA, parse_strict
from tallyworks.sources.files import unsorted_writes
from tallyworks.sources.tables import Table
from tallyworks.streaming.backfill import backfill_log
from tallyworks.streaming.sinks import append_to_table

PARSED_LOG = Table("parsed_log", f"line_id bigint, {FIELDS_SCHEMA}, date string")


def ingest_stream(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Parse every line strictly and append it to ``parsed_log``. Lines without a timestamp get a null date.

    There is no shuffle: each task writes one file for each of the few dates in its input.
    Running the query within ``unsorted_writes`` also avoids the per-task sort by date.
    """
    parsed = parse_strict(lines).select(
        "line_id", *FIELDS, format_date("timestamp").alias("date")
    )
    return append_to_table(parsed, output_dir, PARSED_LOG, ["date"], every)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log as a stream and return the parsed log table."""
    with unsorted_writes(spark):
        return PARSED_LOG.read_output(
            spark, backfill_log(spark, data_dir, ingest_stream)
        )
