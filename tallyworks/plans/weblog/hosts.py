"""Client host metrics. The data can be skewed, as a single proxy may account for a large share of requests."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    min_by,
    struct,
    translate,
    try_divide,
    weekday,
    when,
)

from tallyworks.functions.clock import (
    MINUTE,
    to_date,
    format_date,
    from_epoch_seconds,
    to_epoch_seconds,
)
from tallyworks.operators.sequences import rolling_counts
from tallyworks.operators.totals import with_group_totals
from tallyworks.plans.weblog.parsing import (
    accepted_requests,
    parse_strict,
    timed_requests,
)
from tallyworks.plans.weblog.terms import is_not_found
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.sources.workspace import materialize


def host_profiles(requests: DataFrame) -> DataFrame:
    """Summarize each host's traffic volume, distinct resources, 404s, active period and most requested resource.

    Grouping sets pre-aggregate the requests by (host, resource) and (host, day) in a single pass.
    """
    grouped_df = (
        requests.withColumn("day", to_date("timestamp"))
        .groupingSets(
            [["host", "resource"], ["host", "day"]], "host", "resource", "day"
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_not_found()).alias("errors_404"),
            F.sum("size").alias("bytes"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    is_resource_row = col("resource").isNotNull()
    top_resource_sort_key = struct(-col("requests"), "resource")
    return grouped_df.groupBy("host").agg(
        F.sum(when(is_resource_row, col("requests"))).alias("requests"),
        F.sum(when(is_resource_row, col("errors_404"))).alias("errors_404"),
        count("resource").alias("resources"),
        F.sum(when(is_resource_row, col("bytes"))).alias("bytes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count("day").alias("active_days"),
        min_by("resource", when(is_resource_row, top_resource_sort_key)).alias(
            "top_resource"
        ),
    )


def with_host_totals(log_df: DataFrame) -> DataFrame:
    """Add the host's total requests and bytes to each row, along with the row's percentage of those bytes."""
    aggregations = {"host_requests": count("*"), "host_bytes": F.sum("size")}
    byte_pct = try_divide(100.0 * col("size"), "host_bytes")
    return with_group_totals(log_df, ["host"], aggregations).withColumn(
        "byte_pct", byte_pct
    )


def host_peak_rates(requests: DataFrame, period: int = MINUTE) -> DataFrame:
    """Return each host's peak request count over a rolling ``period``-second window, and when it first occurred."""
    rolling_counts_df = rolling_counts(
        requests, ["host"], to_epoch_seconds("timestamp"), period
    )
    peak_sort_key = struct(-col("count"), "second")
    return rolling_counts_df.groupBy("host").agg(
        F.max("count").alias("peak_requests"),
        from_epoch_seconds(min_by("second", peak_sort_key)).alias("peak_end"),
    )


def host_retention(requests: DataFrame) -> DataFrame:
    """Compute weekly active hosts and retention for each cohort of hosts first seen in the same week.

    Weeks are labeled by their Monday. Weeks in which a cohort had no active hosts are omitted.
    """
    day = to_date("timestamp")
    host_weeks_df = requests.select(
        "host", date_sub(day, weekday(day)).alias("week")
    ).distinct()
    weeks_later = (datediff("week", "first_week") / 7).cast("int")
    return (
        host_weeks_df.withColumn(
            "first_week", F.min("week").over(Window.partitionBy("host"))
        )
        .groupBy(
            format_date("first_week").alias("first_week"),
            weeks_later.alias("weeks_later"),
        )
        .agg(count("*").alias("hosts"))
        .withColumn(
            "retention",
            col("hosts") / F.max("hosts").over(Window.partitionBy("first_week")),
        )
    )


def client_networks(requests: DataFrame) -> DataFrame:
    """Aggregate requests, distinct hosts, bytes and share of all requests by host ``kind`` and ``network``.

    The network is the first two groups of an IP address or the last two labels of a hostname.
    ASCII case is ignored.
    """
    normalized_host = translate(
        "host", string.ascii_uppercase, string.ascii_lowercase
    ).alias("host")
    hosts_df = requests.groupBy(normalized_host).agg(
        count("*").alias("requests"), F.sum("size").alias("bytes")
    )
    host_kind = (
        when(col("host").contains(":"), "ipv6")
        .when(col("host").rlike(r"\A\d+\.\d+\.\d+\.\d+\z"), "ipv4")
        .otherwise("name")
    )
    network = expr(
        "substring_index(host, if(kind = 'ipv6', ':', '.'), if(kind = 'name', -2, 2))"
    ).alias("network")
    networks_df = (
        hosts_df.withColumn("kind", host_kind)
        .groupBy("kind", network)
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("hosts"),
            F.sum("bytes").alias("bytes"),
        )
    )
    networks_df = materialize(networks_df, "networks")
    return networks_df.withColumn(
        "share", col("requests") / networks_df.agg(F.sum("requests")).scalar()
    )


def log_host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a usage profile for each client host."""
    return host_profiles(accepted_requests(ACCESS_LOG.load(spark, data_dir)))


def log_requests_with_host_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log line enriched with its host's totals."""
    # Materialize because the rows are read twice, and reparsing costs more than storing these three columns.
    log_df = materialize(
        parse_strict(ACCESS_LOG.load(spark, data_dir)).select(
            "line_id", "host", "size"
        ),
        "hosts",
    )
    return with_host_totals(log_df)


def log_host_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's busiest 60-second window, to identify clients that flood the server."""
    return host_peak_rates(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def log_host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention for client hosts."""
    return host_retention(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def log_client_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic by client domain or IP address block."""
    return client_networks(accepted_requests(ACCESS_LOG.load(spark, data_dir)))
