"""Approximate traffic metrics from fixed-size sketches, which avoid shuffling every host, resource or size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from tallyworks.functions.clock import to_date, format_date
from tallyworks.plans.weblog.parsing import accepted_requests, timed_requests
from tallyworks.sources.tables import ACCESS_LOG

# 2**14 registers give a standard error of 0.8%.
HOST_SKETCH_BITS = 14
# Tracking this many resources bounds the count error at 3.5 / 8,192 of all requests, or 0.043%.
MAX_TRACKED_RESOURCES = 6_000
# Sketches are pre-merged in this many tasks before the final merge, regardless of the input partition count.
SKETCH_MERGE_PARTITIONS = 64
# A quantile's rank error is at most 1 / 2,000 of the group size.
QUANTILE_ACCURACY = 2_000


def estimate_daily_hosts(requests: DataFrame) -> DataFrame:
    """Count requests and estimate daily and trailing 7-day distinct hosts for each day with timestamped requests.

    Builds one HyperLogLog sketch per day. The weekly estimate comes from the union of seven daily sketches.
    """
    daily_sketches = requests.groupBy(to_date("timestamp").alias("day")).agg(
        count("*").alias("requests"),
        hll_sketch_agg("host", HOST_SKETCH_BITS).alias("hosts"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("date"))
        .agg(
            F.max(when(is_same_day, col("requests"))).alias("requests"),
            F.max(when(is_same_day, hll_sketch_estimate("hosts"))).alias("hosts_day"),
            hll_sketch_estimate(hll_union_agg("hosts")).alias("hosts_week"),
        )
        .filter(col("requests").isNotNull())
        .withColumn("date", format_date("date"))
    )


def find_heavy_hitter_resources(
    requests: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the resources with at least ``min_share`` of all requests, with their estimated hit counts.

    There are no false negatives. Resources below the threshold by less than 0.1% of all requests may be included.
    """
    error_bound = 0.0005
    if min_share < 4 * error_bound:
        raise ValueError(f"The sketch cannot find shares below {4 * error_bound}")
    sketches = (
        requests.withColumn("merger", spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(resource, {MAX_TRACKED_RESOURCES})").alias(
                "sketch"
            ),
            count("*").alias("requests"),
        )
    )
    # Combining zero sketches raises an error. Group by a constant key so that an empty task emits no row.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_RESOURCES})").alias("sketch"),
        F.sum("requests").alias("total_requests"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_RESOURCES})")),
            "total_requests",
        )
        .filter(col("count") >= (min_share - error_bound) * col("total_requests"))
        .toDF("resource", "hits", "total_requests")
    )


def size_quantiles(requests: DataFrame) -> DataFrame:
    """Count non-null response sizes per status and estimate their median, 90th and 99th percentiles."""
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        requests.groupBy("status")
        .agg(
            count("size").alias("n_sizes"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
        .filter(col("n_sizes") > 0)
    )


def approx_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and weekly numbers of distinct client hosts."""
    return estimate_daily_hosts(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def approx_heavy_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources with at least 0.5% of all requests, using a frequent-items sketch."""
    return find_heavy_hitter_resources(
        accepted_requests(ACCESS_LOG.load(spark, data_dir))
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size percentiles for each status."""
    return size_quantiles(accepted_requests(ACCESS_LOG.load(spark, data_dir)))
