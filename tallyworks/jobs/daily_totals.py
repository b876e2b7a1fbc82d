"""Incrementally load log files into a table of daily totals per resource."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyworks.functions.clock import to_date, format_date
from tallyworks.operators.grouping import sum_aggregates
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.plans.weblog.terms import is_not_found
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import Table
from tallyworks.sources.workspace import materialize

DAILY_TOTALS = Table(
    "daily_totals",
    "date string, resource string, hits bigint, errors_404 bigint, bytes bigint",
)
LOADED_FILES = Table("loaded_files", "log_file string")


def merge_log_files(lines: DataFrame, store_path: str) -> int:
    """Merge the lines of complete log files into the stored totals and return the number of new files.

    Previously loaded files are skipped, and only the affected date partitions are read and
    rewritten. The totals and the list of loaded files are committed atomically, so an interrupted
    load is safe to retry.
    """
    snapshot = Snapshot(lines.sparkSession, store_path)
    loaded_files = snapshot.read(LOADED_FILES)
    new_files = materialize(
        lines.select("log_file").distinct().join(loaded_files, "log_file", "anti"),
        "files",
    )
    n_new_files, min_file, max_file = new_files.agg(
        count("*"), F.min("log_file"), F.max("log_file")
    ).first()
    if n_new_files == 0:
        return 0

    # Unlike the join, the range filter is pushed down to the scan, which can then skip older files.
    new_lines = lines.filter(col("log_file").between(min_file, max_file)).join(
        new_files, "log_file", "semi"
    )
    new_totals = materialize(_aggregate_daily_totals(new_lines), "additions")
    affected_dates = [
        row.date for row in new_totals.select("date").distinct().collect()
    ]
    merged_totals = (
        snapshot.read(DAILY_TOTALS, affected_dates)
        .unionByName(new_totals)
        .groupBy("date", "resource")
        .agg(*sum_aggregates("hits", "errors_404", "bytes"))
    )
    snapshot.replace_partitions(
        DAILY_TOTALS, affected_dates, merged_totals, col("date")
    )
    snapshot.replace(LOADED_FILES, loaded_files.unionByName(new_files))
    snapshot.publish()
    return n_new_files


def read_daily_totals(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the hits, 404 errors and bytes per date and resource for all files loaded so far."""
    return Snapshot(spark, store_path).read(DAILY_TOTALS)


def _aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    return (
        timed_requests(lines)
        .groupBy(to_date("timestamp").alias("date"), "resource")
        .agg(
            count("*").alias("hits"),
            count_if(is_not_found()).alias("errors_404"),
            F.sum("size").alias("bytes"),
        )
        .withColumn("date", format_date("date"))
    )
