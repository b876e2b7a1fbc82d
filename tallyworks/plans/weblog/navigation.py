"""Clickstream analysis: page transitions and page-level navigation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.clock import MINUTE, time_bucket, to_epoch_seconds
from tallyworks.operators.graphs import hop_distances, page_rank
from tallyworks.operators.sequences import fill_forward, with_lag_and_lead
from tallyworks.operators.totals import with_group_totals
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.plans.weblog.terms import (
    VISIT_TIMEOUT,
    is_not_found,
    is_page_view,
    request_path,
)
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.sources.workspace import materialize

HOME_PAGE = "/"


def page_views(requests: DataFrame) -> DataFrame:
    """Count views by ``host``, ``second`` and ``page``, and add the host's ``previous`` and ``next`` rows.

    Views in the same second are ordered by page. Aggregating first combines duplicates before the shuffle.
    """
    views_df = (
        requests.filter(is_page_view())
        .groupBy(
            "host",
            to_epoch_seconds("timestamp").alias("second"),
            request_path().alias("page"),
        )
        .count()
    )
    return with_lag_and_lead(
        views_df, ["host"], ["second", "page"], block=time_bucket(col("second"), MINUTE)
    )


def count_page_transitions(
    requests: DataFrame, timeout: int = VISIT_TIMEOUT
) -> DataFrame:
    """Count how often a host navigated from ``from_page`` to a different ``to_page`` within ``timeout`` seconds."""
    gap_seconds = col("second") - col("previous.second")
    return (
        page_views(requests)
        .filter((gap_seconds <= timeout) & (col("previous.page") != col("page")))
        .groupBy(col("previous.page").alias("from_page"), col("page").alias("to_page"))
        .agg(count("*").alias("moves"))
    )


def entry_and_exit_pages(
    requests: DataFrame, timeout: int = VISIT_TIMEOUT
) -> DataFrame:
    """Count views, session entries, exits and bounces (single-view sessions) for each page.

    Here a session is a sequence of a host's page views at most ``timeout`` seconds apart.
    ``bounce_rate`` is bounces / entries, and ``exit_rate`` is exits / views.
    """
    is_entry = col("previous").isNull() | (
        col("second") - col("previous.second") > timeout
    )
    is_exit = col("next").isNull() | (col("next.second") - col("second") > timeout)
    return (
        page_views(requests)
        .groupBy("page")
        .agg(
            F.sum("count").alias("views"),
            count_if(is_entry).alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(is_entry & is_exit & (col("count") == 1)).alias("bounces"),
        )
        .withColumn("bounce_rate", try_divide("bounces", "entries"))
        .withColumn("exit_rate", col("exits") / col("views"))
    )


def broken_link_sources(requests: DataFrame, timeout: int = VISIT_TIMEOUT) -> DataFrame:
    """Count 404 errors and distinct affected hosts by resource and inferred ``source_page``.

    The log has no referrer, so the source is inferred from the host's latest page view at or before the error.
    It is null if there was no page view within ``timeout`` seconds.
    """
    events_df = (
        requests.filter(is_page_view() | is_not_found())
        .groupBy(
            "host",
            to_epoch_seconds("timestamp").alias("second"),
            is_not_found().alias("is_error"),
            when(is_not_found(), col("resource"))
            .otherwise(request_path())
            .alias("resource"),
        )
        .count()
    )
    # Materialize because the forward fill reads the events twice.
    events_df = materialize(events_df, "views-and-errors")
    events_df = events_df.withColumn(
        "view", when(~col("is_error"), struct("second", "resource"))
    )
    minute_bucket = time_bucket(col("second"), MINUTE)
    source_page = when(
        col("second") - col("view.second") <= timeout, col("view.resource")
    )
    return (
        fill_forward(
            events_df,
            ["host"],
            ["second", "is_error", "resource"],
            minute_bucket,
            "view",
        )
        .filter("is_error")
        .groupBy("resource", source_page.alias("source_page"))
        .agg(F.sum("count").alias("errors"), count_distinct("host").alias("hosts"))
    )


def page_transitions(transitions_df: DataFrame) -> DataFrame:
    """Add each row's ``share`` of its page's outgoing transitions to the output of :func:`count_page_transitions`."""
    with_totals_df = with_group_totals(
        transitions_df, ["from_page"], {"departures": F.sum("moves")}
    )
    return with_totals_df.withColumn("share", col("moves") / col("departures")).drop(
        "departures"
    )


def page_scores(transitions_df: DataFrame) -> DataFrame:
    """Compute each page's PageRank, using transition counts as edge weights."""
    return page_rank(transitions_df.toDF("source", "target", "weight")).toDF(
        "page", "score"
    )


def click_depths(transitions_df: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Compute the minimum hop count from ``home_page`` to each page in the transition graph; null if unreachable."""
    return hop_distances(
        transitions_df.toDF("source", "target", "weight"), home_page
    ).toDF("page", "depth")


def _load_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_page_transitions(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def log_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transition counts and probabilities."""
    return page_transitions(_load_page_transitions(spark, data_dir))


def log_entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry, exit and bounce metrics for each page."""
    return entry_and_exit_pages(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def log_broken_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely referring pages for resources that returned a 404."""
    return broken_link_sources(timed_requests(ACCESS_LOG.load(spark, data_dir)))


def log_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's PageRank based on the observed transitions."""
    return page_scores(_load_page_transitions(spark, data_dir))


def log_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of clicks from the home page to each page."""
    return click_depths(_load_page_transitions(spark, data_dir))
