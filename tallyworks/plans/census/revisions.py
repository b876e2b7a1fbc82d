"""Revisions to the register. Each upserts or deletes one cell, keyed by section and age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyworks.functions.clock import MINUTE, time_bucket, to_epoch_seconds
from tallyworks.operators.cleaning import trim_strings
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.operators.sequences import with_lag_and_lead
from tallyworks.plans.census.terms import AGE, AREA_KEYS, CELL_KEYS, COLUMNS
from tallyworks.sources.tables import CENSUS_REVISIONS

UPSERT = "upsert"
DELETE = "delete"
# The latest revision of a cell takes precedence; ties go to the higher revision ID.
PRECEDENCE_COLUMNS = ("issued_at", "revision_id")


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions with a non-null age and a change type of exactly ``upsert`` or ``delete``; trim area names."""
    return trim_strings(
        revisions.filter(
            col(AGE).isNotNull() & col("change_type").isin(UPSERT, DELETE)
        ),
        AREA_KEYS,
    )


def select_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each cell."""
    return top_k_per_group(
        filter_valid_revisions(revisions),
        CELL_KEYS,
        [*map(desc, PRECEDENCE_COLUMNS)],
        1,
    ).drop("position")


def revision_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from deduplicated valid revisions. ``valid_to`` is null for current records."""
    minute = time_bucket(to_epoch_seconds("issued_at"), MINUTE)
    return with_lag_and_lead(
        filter_valid_revisions(revisions).distinct(),
        CELL_KEYS,
        PRECEDENCE_COLUMNS,
        block=minute,
    ).select(
        "revision_id",
        "change_type",
        *COLUMNS,
        col("issued_at").alias("valid_from"),
        col("next.issued_at").alias("valid_to"),
    )


def revised_census(
    census: DataFrame,
    latest_revisions: DataFrame,
    revised_cells: DataFrame | None = None,
) -> DataFrame:
    """Apply the latest revisions: drop the census rows of revised cells and add one row per upsert.

    Spark can only split a skewed cell's join partition when both sides are scans. Unless ``latest_revisions``
    is materialized, pass a materialized table with the same cell keys as ``revised_cells``.
    """
    unchanged = census.join(
        latest_revisions if revised_cells is None else revised_cells,
        list(CELL_KEYS),
        "left_anti",
    )
    upserts = latest_revisions.filter(col("change_type") == UPSERT)
    return unchanged.select(*COLUMNS).unionByName(upserts.select(*COLUMNS))


def census_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's validity interval, for point-in-time queries on the register."""
    return revision_history(CENSUS_REVISIONS.load(spark, data_dir))
