"""Population totals per area, standalone or joined back to each row. Inputs are expected to be trimmed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    get,
    grouping_id,
    lit,
    try_divide,
)

from tallyworks.operators.grouping import sum_by, sum_aggregates
from tallyworks.operators.totals import join_group_totals, with_group_totals
from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.terms import (
    AREA_KEYS,
    COUNT_COLUMNS,
    FOREIGN_MEN,
    FOREIGN_WOMEN,
    NEIGHBOURHOOD,
    SECTION,
    SPANISH_MEN,
    foreigners,
    people,
)

TOTAL_COLUMNS = {count_col: f"total_{count_col}" for count_col in COUNT_COLUMNS}
# Ordered from finest to coarsest granularity.
AREA_LEVELS = ("section", "neighbourhood", "district", "city")


def total_aggregates() -> list[Column]:
    """Return sum expressions for the four raw count columns, including negative values."""
    return [
        F.sum(count_col).alias(total_col)
        for count_col, total_col in TOTAL_COLUMNS.items()
    ]


def population_totals(census: DataFrame) -> DataFrame:
    """Sum the four count columns per area, sorted descending by foreign women, then foreign men."""
    totals = census.groupBy(*AREA_KEYS).agg(*total_aggregates())
    return totals.orderBy(
        desc(TOTAL_COLUMNS[FOREIGN_WOMEN]), desc(TOTAL_COLUMNS[FOREIGN_MEN]), *AREA_KEYS
    )


def with_area_total(
    census: DataFrame, count: str = SPANISH_MEN, subtotals: DataFrame | None = None
) -> DataFrame:
    """Append the area total of column ``count`` to every row. Null area keys are grouped like any other value."""
    return with_group_totals(
        census, AREA_KEYS, {TOTAL_COLUMNS[count]: F.sum(count)}, subtotals
    )


def join_area_total(census: DataFrame, count: str = SPANISH_MEN) -> DataFrame:
    """Append the area total like :func:`with_area_total`, but drop rows where either area key is null."""
    return join_group_totals(census, AREA_KEYS, {TOTAL_COLUMNS[count]: F.sum(count)})


def join_totals_by_neighbourhood_name(
    census: DataFrame, count: str = SPANISH_MEN, subtotals: DataFrame | None = None
) -> DataFrame:
    """Join area totals on neighbourhood name only, so each row fans out to one per district using that name."""
    return join_group_totals(
        census,
        AREA_KEYS,
        {TOTAL_COLUMNS[count]: F.sum(count)},
        on=[NEIGHBOURHOOD],
        subtotals=subtotals,
    )


def area_rollup(census: DataFrame) -> DataFrame:
    """Roll up population, foreign population and foreign percentage from section to city level.

    Columns below a row's ``level`` are null. The census is pre-aggregated by section, so that the rollup
    expands one row per section instead of every census row.
    """
    sections = sum_by(
        census, [*AREA_KEYS, SECTION], {"people": people(), "foreigners": foreigners()}
    )
    level = get(lit(list(AREA_LEVELS)), bit_count(grouping_id()))
    return (
        sections.rollup(*AREA_KEYS, SECTION)
        .agg(level.alias("level"), *sum_aggregates("people", "foreigners"))
        .select("level", *sections.columns)
        .withColumn("foreign_pct", try_divide(100.0 * col("foreigners"), "people"))
    )


def census_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Spanish and foreign men and women per district and neighbourhood."""
    return population_totals(load_census(spark, data_dir))


def census_rows_with_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every census row with the total of Spanish men for its district and neighbourhood."""
    return with_area_total(load_census(spark, data_dir))


def census_join_totals_by_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join census rows to area totals of Spanish men on district and neighbourhood, dropping null keys."""
    return join_area_total(load_census(spark, data_dir))


def census_join_totals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join census rows to area totals of Spanish men on neighbourhood name only."""
    return join_totals_by_neighbourhood_name(load_census(spark, data_dir))


def census_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population and foreign share at city, district, neighbourhood and section level."""
    return area_rollup(load_census(spark, data_dir))
