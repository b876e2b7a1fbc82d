"""Streaming ingestion of raw text logs from several servers, each delivering complete files to its own directory.

Valid and quarantined lines are two partitions of a single streaming sink. Each batch is therefore parsed
once, needs no shuffle, and is committed to both tables atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.jobs.log_ingest import LOADED, with_outcomes
from tallyworks.plans.weblog.parsing import FIELDS, FIELDS_SCHEMA
from tallyworks.sources.files import read_log_stream
from tallyworks.sources.tables import Table
from tallyworks.streaming.sinks import append_to_table

_LINES = Table(
    "lines",
    f"server string, log_file string, {FIELDS_SCHEMA}, value string, outcome string, kind string, date string",
)


def follow_servers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Ingest every file that arrives in ``input_dir/SERVER`` exactly once, regardless of its name or content."""
    server_dir = substring_index(substring_index("log_file", "/", -2), "/", 1)
    server = url_decode(replace(server_dir, lit("+"), lit("%2B")))
    kind = when(col("outcome") == LOADED, "requests").otherwise("quarantine")
    lines = with_outcomes(read_log_stream(spark, input_dir, batch_bytes))
    lines = lines.select(
        server.alias("server"),
        "log_file",
        *FIELDS,
        "value",
        "outcome",
        kind.alias("kind"),
        "date",
    )
    return append_to_table(lines, output_dir, _LINES, ["kind", "date"], every)


def read_loaded_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return valid lines with their server, file and seven parsed fields, from a table partitioned by ``date``."""
    lines = _LINES.read_output(spark, output_dir).filter("kind = 'requests'")
    return lines.select("server", "log_file", *FIELDS, "date")


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return quarantined lines with their server, file, raw text and outcome."""
    lines = _LINES.read_output(spark, output_dir).filter("kind = 'quarantine'")
    return lines.select("server", "log_file", "value", "outcome")


def read_server_traffic(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return line counts and total bytes per server, outcome and date; quarantined lines have null date and bytes."""
    loaded = read_loaded_requests(spark, output_dir).withColumn("outcome", lit(LOADED))
    lines = loaded.unionByName(
        read_quarantined_lines(spark, output_dir), allowMissingColumns=True
    )
    return lines.groupBy("server", "outcome", "date").agg(
        count("*").alias("n_lines"), F.sum("size").alias("bytes")
    )
