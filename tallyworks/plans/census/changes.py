"""Year-over-year register changes and population projections. Inputs are expected to be trimmed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tallyworks.plans.census.register import load_census, load_delivery
from tallyworks.plans.census.terms import (
    AGE,
    AREA_KEYS,
    CELL_KEYS,
    COUNT_COLUMNS,
    DISTRICT,
    SECTION,
    headcount,
    people,
)

OLDEST_PROJECTED_AGE = 100
PARENT_AGES = range(15, 50)


def cell_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the (section, age) cells that were ``added``, ``removed`` or ``changed`` in any count column."""
    sign = when(col("is_after"), 1).otherwise(-1)
    differences = [
        F.abs(F.sum(sign * headcount(count_col))) for count_col in COUNT_COLUMNS
    ]
    cells = (
        _union_years(before, after)
        .groupBy(*CELL_KEYS)
        .agg(*_population_aggregates(), (greatest(*differences) > 0).alias("differs"))
        .dropna(subset=CELL_KEYS)
    )
    change = (
        when(col("people_before").isNull(), "added")
        .when(col("people_after").isNull(), "removed")
        .when(col("differs"), "changed")
    )
    return cells.filter(change.isNotNull()).select(
        *CELL_KEYS, change.alias("change"), "people_before", "people_after"
    )


def yearly_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each area's population in both years and its growth, which is null if either year has no rows for it."""
    growth = col("people_after") - col("people_before")
    return (
        _union_years(before, after)
        .groupBy(*AREA_KEYS)
        .agg(*_population_aggregates())
        .withColumns(
            {
                "growth": growth,
                "growth_pct": try_divide(100.0 * growth, "people_before"),
            }
        )
    )


def reassigned_sections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count reassigned sections and their current population for each (old area, new area) pair.

    This explains apparent growth caused by a rename or boundary change. In each year a section is
    assigned to its most frequent area, so that a few mistyped names do not count as a reassignment.
    """
    area_counts = (
        _union_years(before, after)
        .groupBy(SECTION, "is_after", *AREA_KEYS)
        .agg(count("*").alias("rows"), F.sum(people()).alias("people"))
    )
    area = struct(*AREA_KEYS)
    row_count_desc = struct(-col("rows"), *AREA_KEYS)
    sections = area_counts.groupBy(SECTION).agg(
        min_by(area, when(~col("is_after"), row_count_desc)).alias("old"),
        min_by(area, when(col("is_after"), row_count_desc)).alias("new"),
        F.sum(when(col("is_after"), col("people"))).alias("people"),
    )
    return (
        sections.filter(col("old") != col("new"))
        .groupBy(
            *(
                col(year)[name].alias(f"{year}_{name}")
                for year in ("old", "new")
                for name in AREA_KEYS
            )
        )
        .agg(count("*").alias("sections"), F.sum("people").alias("people"))
    )


def population_projection(
    before: DataFrame, after: DataFrame, years: int = 20
) -> DataFrame:
    """Project each district's population by age (0 to 100) for each of the next ``years`` years.

    Uses the cohort-change-ratio method. Each year, a cohort is scaled by the ratio observed at its age
    between the two snapshots, and the ratio of newborns to people aged 15 to 49 is held constant.
    Each district is aggregated to one row of 101 cohorts, so iterating over years needs no further shuffle.
    """
    by_age = (
        _union_years(before, after)
        .filter(col(AGE).between(0, OLDEST_PROJECTED_AGE) & col(DISTRICT).isNotNull())
        .groupBy(DISTRICT, AGE)
        .agg(*_population_aggregates())
    )
    districts = by_age.groupBy(DISTRICT).agg(
        map_from_entries(collect_list(struct(AGE, "people_before"))).alias("old"),
        map_from_entries(collect_list(struct(AGE, "people_after"))).alias("new"),
        count("people_after").alias("delivered_ages"),
    )

    def cohort_size(map_col: str, age: Column) -> Column:
        return zeroifnull(try_element_at(map_col, age)).cast("double")

    ages = sequence(lit(0), lit(OLDEST_PROJECTED_AGE))
    rates = districts.filter(col("delivered_ages") > 0).select(
        DISTRICT,
        transform(ages, lambda age: cohort_size("new", age)).alias("present"),
        transform(
            ages,
            lambda age: _safe_divide(
                cohort_size("new", age + 1), cohort_size("old", age)
            ),
        ).alias("ratios"),
    )
    rates = rates.withColumn(
        "fertility",
        _safe_divide(
            col("present")[0], _parent_age_population(col("present"), youngest=0)
        ),
    )

    def project_next_year(acc: Column, _: Column) -> Column:
        aged_cohorts = zip_with(
            element_at(acc, -1), "ratios", lambda cohort, ratio: cohort * ratio
        )
        newborns = col("fertility") * _parent_age_population(aged_cohorts, youngest=1)
        return array_append(
            acc, array_prepend(F.slice(aged_cohorts, 1, OLDEST_PROJECTED_AGE), newborns)
        )

    projections = aggregate(
        array_repeat(lit(0), years), array("present"), project_next_year
    )
    return (
        rates.select(DISTRICT, posexplode(projections).alias("year", "cohorts"))
        .filter(col("year") > 0)
        .select(DISTRICT, "year", posexplode("cohorts").alias("age", "people"))
    )


def _union_years(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union both years with an ``is_after`` flag, so that one aggregation can compare them without a join."""
    return before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )


def _population_aggregates() -> list[Column]:
    return [
        F.sum(when(~col("is_after"), people())).alias("people_before"),
        F.sum(when(col("is_after"), people())).alias("people_after"),
    ]


def _parent_age_population(cohorts: Column, youngest: int) -> Column:
    """Sum the population of reproductive age in a cohort array that starts at age ``youngest``."""
    parent_cohorts = F.slice(
        cohorts, PARENT_AGES.start - youngest + 1, len(PARENT_AGES)
    )
    return aggregate(parent_cohorts, lit(0.0), lambda total, cohort: total + cohort)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def census_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (section, age) cells that differ between last year's census and this year's delivery."""
    return cell_changes(load_census(spark, data_dir), load_delivery(spark, data_dir))


def census_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year population growth for each neighbourhood."""
    return yearly_growth(load_census(spark, data_dir), load_delivery(spark, data_dir))


def census_reassigned_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbourhoods that were renamed or had sections reassigned since last year."""
    return reassigned_sections(
        load_census(spark, data_dir), load_delivery(spark, data_dir)
    )


def census_population_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each district's population by age over the next twenty years."""
    return population_projection(
        load_census(spark, data_dir), load_delivery(spark, data_dir)
    )
