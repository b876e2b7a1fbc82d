"""Site traffic over time: daily metrics and outage detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, min_by, struct, when

from tallyworks.functions.clock import (
    DAY,
    MINUTE,
    to_date,
    format_date,
    from_epoch_seconds,
    time_bucket,
    to_epoch_seconds,
)
from tallyworks.operators.sequences import with_lag_and_lead
from tallyworks.plans.weblog.parsing import accepted_requests, timed_requests
from tallyworks.plans.weblog.terms import is_error, status_in_class
from tallyworks.sources.tables import ACCESS_LOG


def daily_summary(requests: DataFrame) -> DataFrame:
    """Compute daily requests, bytes, errors, peak hour and exact distinct counts of hosts, new hosts and resources.

    Grouping sets pre-aggregate the timestamped requests by (day, host), (day, resource) and (day, hour)
    in a single pass. Each metric is then computed from the relevant grouping set.
    """
    grouped_df = (
        requests.withColumns({"day": to_date("timestamp"), "hour": hour("timestamp")})
        .groupingSets(
            [["day", "host"], ["day", "resource"], ["day", "hour"]],
            "day",
            "host",
            "resource",
            "hour",
        )
        .agg(
            count("*").alias("requests"),
            F.sum("size").alias("bytes"),
            count_if(is_error()).alias("errors"),
        )
        .withColumn(
            "first_day",
            F.min("day").over(Window.partitionBy("host", "resource", "hour")),
        )
    )
    is_hour_row = col("hour").isNotNull()
    peak_sort_key = struct(-col("requests"), "hour")
    return grouped_df.groupBy(format_date("day").alias("date")).agg(
        F.sum(when(is_hour_row, col("requests"))).alias("requests"),
        count("host").alias("hosts"),
        count(when(col("day") == col("first_day"), col("host"))).alias("new_hosts"),
        count("resource").alias("resources"),
        F.sum(when(is_hour_row, col("bytes"))).alias("bytes"),
        F.sum(when(is_hour_row, col("errors"))).alias("errors"),
        min_by("hour", when(is_hour_row, peak_sort_key)).alias("peak_hour"),
    )


def status_shares_by_day(requests: DataFrame) -> DataFrame:
    """Compute daily request counts by status class, with client and server error percentages."""
    daily_df = requests.groupBy(to_date("timestamp").alias("date")).agg(
        *(
            count_if(status_in_class(digit)).alias(f"n_{digit}xx")
            for digit in (2, 3, 4, 5)
        ),
        count_if(~col("status").between(200, 599)).alias("n_other"),
        *(
            (100 * count_if(status_in_class(digit)) / count("*")).alias(
                f"pct_{digit}xx"
            )
            for digit in (4, 5)
        ),
    )
    return daily_df.withColumn("date", format_date("date"))


def outage_gaps(requests: DataFrame, threshold_seconds: int = 10 * MINUTE) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive timestamped requests.

    Such a gap cannot fit inside a threshold-sized time bucket, so only each bucket's first and last
    timestamps are kept. By default this leaves at most 144 rows per day, regardless of traffic volume.
    """
    buckets_df = (
        requests.select(to_epoch_seconds("timestamp").alias("second"))
        .groupBy(time_bucket(col("second"), threshold_seconds + 1))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    lagged_df = with_lag_and_lead(
        buckets_df, [], ["first", "last"], block=time_bucket(col("first"), DAY)
    )
    gap_start = col("previous.last")
    gap_end = col("first")
    return lagged_df.filter(gap_end - gap_start > threshold_seconds).select(
        from_epoch_seconds(gap_start).alias("gap_start"),
        from_epoch_seconds(gap_end).alias("gap_end"),
        (gap_end - gap_start).alias("seconds"),
    )


def log_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key traffic metrics for each day."""
    return daily_summary(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def log_status_shares_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts by status class, with error percentages."""
    return status_shares_by_day(accepted_requests(ACCESS_LOG.load(spark, data_dir)))


def log_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of more than 10 minutes with no logged requests."""
    return outage_gaps(timed_requests(ACCESS_LOG.load(spark, data_dir)))
