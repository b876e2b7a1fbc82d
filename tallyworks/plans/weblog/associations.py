"""Association rules between pages viewed in the same visit, for related-page recommendations."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    sequence,
    size,
    sort_array,
)

from tallyworks.functions.clock import time_bucket, to_epoch_seconds
from tallyworks.operators.sequences import merge_intervals
from tallyworks.operators.totals import salted_join
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.plans.weblog.terms import VISIT_TIMEOUT, is_page_view, request_path
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.sources.workspace import materialize


def distinct_pages_per_visit(
    requests: DataFrame, timeout: int = VISIT_TIMEOUT
) -> DataFrame:
    """Return the distinct pages of each visit, keyed by ``host`` and ``start`` in epoch seconds.

    A host's views within one timeout-sized bucket belong to the same visit. Visits are built from the
    buckets and joined back to them, so a hot host such as a proxy never sends all its views to one task.
    """
    seconds = to_epoch_seconds("timestamp")
    bucket_size = timeout + 1
    views = requests.filter(is_page_view()).groupBy(
        "host", time_bucket(seconds, bucket_size).alias("slot"), request_path()
    )
    views = materialize(
        views.agg(F.min(seconds), F.max(seconds)).toDF(
            "host", "slot", "page", "start", "end"
        ),
        "views",
    )
    buckets = explode(
        sequence(
            time_bucket(col("start"), bucket_size), time_bucket(col("end"), bucket_size)
        )
    )
    visits = merge_intervals(views, ["host"], timeout, []).select(
        "host", "start", buckets.alias("slot")
    )
    return (
        views.drop("start")
        .join(visits, ["host", "slot"])
        .select("host", "start", "page")
        .distinct()
    )


def pages_viewed_together(
    requests: DataFrame,
    min_visits: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    timeout: int = VISIT_TIMEOUT,
) -> DataFrame:
    """Return ordered page pairs that co-occur in at least ``min_visits`` visits and ``min_support`` of all visits.

    ``confidence`` is the fraction of visits to ``page`` that also include ``other_page``, and ``lift`` is
    the confidence divided by the support of ``other_page``. Infrequent pages cannot be in a frequent pair,
    so they are pruned first. Visits with the same frequent pages are grouped and expanded into pairs once.
    """
    visit_pages = materialize(
        distinct_pages_per_visit(requests, timeout), "visit-pages"
    )
    n_visits = visit_pages.select("host", "start").distinct().count()
    is_frequent = col("visits") >= max(min_visits, math.ceil(min_support * n_visits))
    pages = materialize(
        visit_pages.groupBy("page").agg(count("*").alias("visits")).filter(is_frequent),
        "frequent-pages",
    )

    baskets = salted_join(visit_pages, pages, ["page"], "visits").groupBy(
        "host", "start"
    )
    baskets = (
        baskets.agg(sort_array(collect_list("page")).alias("pages"))
        .groupBy("pages")
        .count()
    )
    # Rebalance so that pair generation for a crawler's long visit is distributed across many tasks.
    antecedents = (
        baskets.filter(size("pages") > 1)
        .withColumn("page", explode("pages"))
        .hint("rebalance", "page")
    )
    pairs = antecedents.withColumn("other_page", explode("pages")).filter(
        "page != other_page"
    )
    pairs = (
        pairs.groupBy("page", "other_page")
        .agg(F.sum("count").alias("visits"))
        .filter(is_frequent)
    )
    confidence = col("visits") / col("own")
    return (
        pairs.join(pages.toDF("page", "own"), "page")
        .join(pages.toDF("other_page", "others"), "other_page")
        .select(
            "page",
            "other_page",
            "visits",
            (col("visits") / n_visits).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("others") / n_visits)).alias("lift"),
        )
    )


def log_pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pages that are frequently viewed in the same visit."""
    return pages_viewed_together(timed_requests(ACCESS_LOG.load(spark, data_dir)))
