"""Resource metrics: bandwidth, popularity, broken links and directory rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    replace,
    sequence,
    try_divide,
    when,
)

from tallyworks.functions.clock import to_date, format_date
from tallyworks.functions.text import default_if_empty
from tallyworks.operators.grouping import sum_by
from tallyworks.operators.ranking import top_k_per_group, with_running_totals
from tallyworks.plans.weblog.parsing import accepted_requests, timed_requests
from tallyworks.plans.weblog.terms import (
    file_extension,
    is_error,
    is_not_found,
    request_path,
)
from tallyworks.sources.tables import ACCESS_LOG


def resource_byte_shares(requests: DataFrame) -> DataFrame:
    """Rank all resources by bytes sent, with their individual and cumulative share of total bytes.

    Null and negative sizes are treated as 0.
    """
    resource_bytes_df = sum_by(
        requests, ["resource"], {"bytes": greatest("size", lit(0))}
    )
    running_total_exprs = {"position": lit(1), "sent": col("bytes")}
    return with_running_totals(
        resource_bytes_df, [desc("bytes"), "resource"], running_total_exprs
    ).select(
        "resource",
        "bytes",
        "position",
        try_divide("bytes", "sent_overall").alias("share"),
        try_divide("sent", "sent_overall").alias("cumulative_share"),
    )


def top_resources_per_day(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most requested resources, with their share of that day's timestamped requests."""
    hits_df = requests.groupBy(to_date("timestamp").alias("day"), "resource").agg(
        count("*").alias("hits")
    )
    top_resources_df = top_k_per_group(hits_df, ["day"], [desc("hits"), "resource"], k)
    return top_resources_df.join(
        sum_by(hits_df, ["day"], {"day_hits": "hits"}), "day"
    ).select(
        format_date("day").alias("date"),
        "position",
        "resource",
        "hits",
        (col("hits") / col("day_hits")).alias("share"),
    )


def broken_links(requests: DataFrame) -> DataFrame:
    """Summarize each resource with a 404: error count, affected hosts, first and last error, and last success."""
    is_success = col("status").between(200, 399)
    error_time = when(is_not_found(), col("timestamp"))
    return (
        requests.groupBy("resource")
        .agg(
            count_if(is_not_found()).alias("errors"),
            count_distinct(when(is_not_found(), col("host"))).alias("hosts"),
            F.min(error_time).alias("first_error"),
            F.max(error_time).alias("last_error"),
            F.max(when(is_success, col("timestamp"))).alias("last_ok"),
        )
        .filter(col("errors") > 0)
    )


def directory_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate hits, distinct hosts and bytes for each directory, including its subdirectories.

    Paths are not normalized, and those without a leading slash are ignored. The root directory covers
    every request, but partial aggregation reduces it to one row per host before the shuffle.
    """
    slash_count = octet_length("path") - octet_length(replace("path", lit("/")))
    return (
        requests.filter(col("resource").startswith("/"))
        .select(request_path().alias("path"), "host", "size")
        .withColumn("depth", explode(sequence(lit(0), slash_count - 1)))
        .withColumn("directory", expr("substring_index(path, '/', depth + 1) || '/'"))
        .groupBy("directory", "depth")
        .agg(
            count("*").alias("hits"),
            count_distinct("host").alias("hosts"),
            F.sum("size").alias("bytes"),
        )
    )


def file_type_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate hits, bytes, errors and the browser cache hit ratio (share of 304 responses) by file type."""
    file_type = when(request_path().endswith("/"), "(directory)").otherwise(
        file_extension()
    )
    file_types_df = requests.groupBy(file_type.alias("file_type")).agg(
        count("*").alias("hits"),
        F.sum("size").alias("bytes"),
        count_if(is_error()).alias("errors"),
        (count_if(col("status") == 304) / count("*")).alias("cached_share"),
    )
    return file_types_df.withColumn(
        "file_type", default_if_empty(col("file_type"), "(none)")
    )


def log_resource_byte_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's share of total bandwidth."""
    return resource_byte_shares(accepted_requests(ACCESS_LOG.load(spark, data_dir)))


def log_top_resources_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most requested resources for each day."""
    return top_resources_per_day(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def log_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error history of every resource that returned a 404."""
    return broken_links(accepted_requests(ACCESS_LOG.load(spark, data_dir)))


def log_directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals for each directory, including its subdirectories."""
    return directory_rollup(accepted_requests(ACCESS_LOG.load(spark, data_dir)))


def log_file_type_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics by file type."""
    return file_type_traffic(accepted_requests(ACCESS_LOG.load(spark, data_dir)))
