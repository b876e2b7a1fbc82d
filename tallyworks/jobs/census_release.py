"""Publish resident counts by section, nationality and age band, with small-cell suppression."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from tallyworks.operators.grouping import sum_by
from tallyworks.plans.census.ages import age_band
from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.terms import (
    SECTION,
    foreigners,
    has_plausible_age,
    spaniards,
)
from tallyworks.sources.files import read_csv, write_csv
from tallyworks.sources.workspace import materialize, new_scratch_path

# Minimum non-zero count that may be published.
SUPPRESSION_THRESHOLD = 5


class DisclosureError(RuntimeError):
    """Raised when a release would disclose a non-zero count below the suppression threshold."""


def protected_cells(
    census: DataFrame, threshold: int = SUPPRESSION_THRESHOLD
) -> DataFrame:
    """Return ``people`` per section, nationality and age band, with the suppression ``status`` and group total.

    Counts from 1 to ``threshold - 1`` get ``primary`` suppression. If a group has exactly one, it could be
    derived from the total, so the next smallest count gets ``secondary`` suppression. A total made up only
    of primary counts is also suppressed. Each group has one row per age band, so window partitions are small.
    """
    measures = {"spanish": spaniards(), "foreign": foreigners()}
    band_totals = sum_by(
        census.filter(has_plausible_age()), [SECTION, age_band()], measures
    )
    cells = band_totals.unpivot(
        [SECTION, "age_from"], list(measures), "nationality", "value"
    )
    window = Window.partitionBy(SECTION, "nationality")
    value = col("value")
    is_small = value.between(1, threshold - 1)
    cell = struct("value", "age_from")
    n_small = count_if(is_small).over(window)
    secondary_cell = F.min(when(value >= threshold, cell)).over(window)
    status = (
        when(is_small, "primary")
        .when((n_small == 1) & (cell == secondary_cell), "secondary")
        .otherwise("published")
    )
    group_total = when(
        (n_small == 0) | secondary_cell.isNotNull(), F.sum(value).over(window)
    )
    people = when(col("status") == "published", value).alias("people")
    flagged_cells = cells.withColumns({"status": status, "group_total": group_total})
    return flagged_cells.select(
        SECTION, "nationality", "age_from", "status", people, "group_total"
    )


def publish_release(
    census: DataFrame, output_dir: str, threshold: int = SUPPRESSION_THRESHOLD
) -> DataFrame:
    """Validate the output of :func:`protected_cells`, write it as CSV to a new directory and read it back."""
    cells = materialize(protected_cells(census, threshold), "release")
    is_disclosive = col("people").between(1, threshold - 1) | col(
        "group_total"
    ).between(1, threshold - 1)
    if violation := cells.filter(is_disclosive).first():
        raise DisclosureError(
            f"Section {violation[SECTION]} would show a count under {threshold}"
        )
    write_csv(cells, output_dir)
    return read_csv(census.sparkSession, output_dir, cells.schema)


def census_protected_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return resident counts by section, nationality and age band, with small counts suppressed."""
    return publish_release(
        load_census(spark, data_dir), new_scratch_path(spark, "census-release")
    )
