"""Population analyses by age. Inputs are expected to be trimmed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, try_divide, when

from tallyworks.operators.grouping import sum_by
from tallyworks.operators.pivots import pivot_sum, with_row_percentages
from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.terms import (
    AGE,
    AREA_KEYS,
    COUNT_COLUMNS,
    DISTRICT,
    FOCUS_DISTRICTS,
    FOREIGN_MEN,
    SPANISH_MEN,
    SPANISH_WOMEN,
    has_plausible_age,
    headcount,
    people,
)

BAND_YEARS = 5
LAST_BAND_START = 100
WORKING_AGES = (16, 64)
SHARE_DISTRICTS = ("CENTRO", "BARAJAS", "RETIRO")


def women_by_age(
    census: DataFrame, districts: Sequence[str] | None = FOCUS_DISTRICTS
) -> DataFrame:
    """Sum Spanish women by age, pivoted on district. Pass ``districts=None`` to include all districts."""
    return pivot_sum(census, AGE, DISTRICT, SPANISH_WOMEN, districts)


def women_shares_by_age(
    census: DataFrame, districts: Sequence[str] = SHARE_DISTRICTS
) -> DataFrame:
    """Return :func:`women_by_age` with each district's percentage of the row total as ``MUJERES_<district>``."""
    return with_row_percentages(
        women_by_age(census, sorted(districts)), districts, prefix="MUJERES_"
    )


def age_band() -> Column:
    """Return the lower bound of the row's five-year age band as ``age_from``. The last band is open-ended."""
    return least(col(AGE) - col(AGE) % BAND_YEARS, lit(LAST_BAND_START)).alias(
        "age_from"
    )


def age_pyramid(census: DataFrame) -> DataFrame:
    """Sum population by district, age band, nationality and sex, with its percentage of the district total."""
    bands = sum_by(
        census.filter(has_plausible_age()),
        [DISTRICT, age_band()],
        {c: headcount(c) for c in COUNT_COLUMNS},
    )
    category = col("counted")
    district_population = F.sum("people").over(Window.partitionBy(DISTRICT))
    return bands.unpivot(
        [DISTRICT, "age_from"], COUNT_COLUMNS, "counted", "people"
    ).select(
        DISTRICT,
        "age_from",
        when(category.isin(SPANISH_MEN, SPANISH_WOMEN), "spanish")
        .otherwise("foreign")
        .alias("nationality"),
        when(category.isin(SPANISH_MEN, FOREIGN_MEN), "men")
        .otherwise("women")
        .alias("sex"),
        "people",
        try_divide(100.0 * col("people"), district_population).alias("pct"),
    )


def age_indicators(census: DataFrame) -> DataFrame:
    """Compute population, mean age, exact median age and dependency ratio (per 100 of working age) for each area.

    All metrics are derived from the area's age histogram, which has at most 121 rows.
    """
    area_window = Window.partitionBy(*AREA_KEYS)
    histogram = sum_by(
        census.filter(has_plausible_age()), [*AREA_KEYS, AGE], {"residents": people()}
    )
    reaches_half = 2 * F.sum("residents").over(area_window.orderBy(AGE)) >= F.sum(
        "residents"
    ).over(area_window)

    residents = col("residents")
    population = F.sum(residents)
    working_age_population = F.sum(when(col(AGE).between(*WORKING_AGES), residents))
    return (
        histogram.withColumn("reaches_half", reaches_half & (residents > 0))
        .groupBy(*AREA_KEYS)
        .agg(
            population.alias("people"),
            try_divide(F.sum(col(AGE) * residents), population).alias("mean_age"),
            F.min(when(col("reaches_half"), col(AGE))).alias("median_age"),
            try_divide(
                100.0 * (population - working_age_population), working_age_population
            ).alias("dependency_pct"),
        )
    )


def census_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Spanish women by age in BARAJAS, CENTRO and RETIRO."""
    return women_by_age(load_census(spark, data_dir))


def census_pivot_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage split of Spanish women across BARAJAS, CENTRO and RETIRO for each age."""
    return women_shares_by_age(load_census(spark, data_dir))


def census_pivot_all_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Spanish women by age for every district in the census."""
    return women_by_age(load_census(spark, data_dir), districts=None)


def census_age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's age pyramid in long format."""
    return age_pyramid(load_census(spark, data_dir))


def census_age_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age statistics for each neighbourhood."""
    return age_indicators(load_census(spark, data_dir))
