"""Queries on neighbourhood and district names. Inputs are expected to be trimmed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tallyworks.operators.placement import run_sql
from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.terms import DISTRICT, NEIGHBOURHOOD, NEIGHBOURHOOD_CODE


def neighbourhoods(census: DataFrame) -> DataFrame:
    """Return the distinct neighbourhood (code, name) pairs, sorted."""
    columns = (NEIGHBOURHOOD_CODE, NEIGHBOURHOOD)
    return census.select(*columns).distinct().orderBy(*columns)


def neighbourhood_count(
    census: DataFrame, subtotals: DataFrame | None = None
) -> DataFrame:
    """Count distinct neighbourhood names exactly, leaving ``census`` registered as the view ``trimmed_census``.

    If per-neighbourhood ``subtotals`` are given, they are registered as ``census_subtotals`` and queried instead.
    """
    view, source_df = (
        ("trimmed_census", census)
        if subtotals is None
        else ("census_subtotals", subtotals)
    )
    query = f"SELECT count(DISTINCT {NEIGHBOURHOOD}) AS n_neighbourhoods FROM {view}"
    return run_sql(
        census.sparkSession, query, **{"trimmed_census": census, view: source_df}
    )


def with_district_name_length(census: DataFrame) -> DataFrame:
    """Append ``longitud``, the district name's length in code points.

    The temporary constant column ``valor_5`` is added alongside it and dropped from the result.
    """
    return census.withColumns({"longitud": length(DISTRICT), "valor_5": lit(5)}).drop(
        "valor_5"
    )


def census_distinct_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all neighbourhoods by code and name."""
    return neighbourhoods(load_census(spark, data_dir))


def census_neighbourhood_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct neighbourhood names."""
    return neighbourhood_count(load_census(spark, data_dir))


def census_district_name_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every census row with the length of its district name."""
    return with_district_name_length(load_census(spark, data_dir))
