"""Geographic distribution of foreign residents. Inputs are expected to be trimmed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide

from tallyworks.operators.grouping import sum_by
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.operators.totals import with_group_totals
from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.terms import (
    DISTRICT,
    SECTION,
    foreigners,
    people,
    spaniards,
)


def top_foreign_sections(census: DataFrame, k: int = 10) -> DataFrame:
    """Return each district's top ``k`` populated sections by foreign share, with the district-wide share."""
    sections = sum_by(
        census, [DISTRICT, SECTION], {"people": people(), "foreigners": foreigners()}
    )
    sections = sections.filter(col("people") > 0)
    top_sections = top_k_per_group(
        sections.withColumn("foreign_share", col("foreigners") / col("people")),
        [DISTRICT],
        [desc("foreign_share"), SECTION],
        k,
    )
    district_shares = sections.groupBy(col(DISTRICT).alias("district")).agg(
        (F.sum("foreigners") / F.sum("people")).alias("district_share")
    )
    return top_sections.join(
        district_shares, col(DISTRICT).eqNullSafe(col("district"))
    ).select(DISTRICT, "position", SECTION, "people", "foreign_share", "district_share")


def segregation_index(census: DataFrame) -> DataFrame:
    """Compute each district's section count and index of dissimilarity between foreign and Spanish residents.

    The index is the fraction of either group that would have to change section for the two distributions
    to match. It is null for a district that lacks one of the groups.
    """
    sections = sum_by(
        census,
        [DISTRICT, SECTION],
        {"foreigners": foreigners(), "spaniards": spaniards()},
    )
    district_totals = {
        "all_foreigners": F.sum("foreigners"),
        "all_spaniards": F.sum("spaniards"),
    }
    share_diff = try_divide("foreigners", "all_foreigners") - try_divide(
        "spaniards", "all_spaniards"
    )
    return (
        with_group_totals(sections, [DISTRICT], district_totals)
        .groupBy(DISTRICT)
        .agg(
            count("*").alias("sections"),
            (F.sum(F.abs(share_diff)) / 2).alias("dissimilarity"),
        )
    )


def census_top_foreign_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sections of each district by share of foreign residents."""
    return top_foreign_sections(load_census(spark, data_dir))


def census_segregation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure residential segregation between foreign and Spanish residents in each district."""
    return segregation_index(load_census(spark, data_dir))
