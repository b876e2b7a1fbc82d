"""Build the standard census analyses and a partitioned table from a delivery of register files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyworks.functions.columns import quoted_col
from tallyworks.functions.text import to_number
from tallyworks.operators.cleaning import trim_strings
from tallyworks.operators.totals import subtotals_by
from tallyworks.plans.census.ages import SHARE_DISTRICTS, women_shares_by_age
from tallyworks.plans.census.names import (
    neighbourhood_count,
    neighbourhoods,
    with_district_name_length,
)
from tallyworks.plans.census.register import restore_delivery
from tallyworks.plans.census.terms import (
    AGE,
    AREA_KEYS,
    COLUMNS,
    COUNT_COLUMNS,
    DISTRICT,
    NEIGHBOURHOOD_CODE,
)
from tallyworks.plans.census.totals import (
    join_totals_by_neighbourhood_name,
    population_totals,
    with_area_total,
)
from tallyworks.sources.delimited import (
    Dialect,
    cast_columns,
    infer_type_mapping,
    read_fields,
)
from tallyworks.sources.files import write_tables
from tallyworks.sources.workspace import materialize, new_scratch_path


def analyse_register(
    spark: SparkSession, input_dir: str, output_dir: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Load and clean the register files, write the analyses and census table, and return the area totals.

    Each analysis is written to ``output_dir/<name>`` and the cleaned rows to ``output_dir/census``,
    partitioned by district and neighbourhood. Existing output is overwritten.
    """
    # Text parsing is the expensive step, so materialize it once and let all analyses read columnar data.
    census = materialize(_read_clean_census(spark, input_dir, dialect), "register")
    subtotals = materialize(_compute_subtotals(census), "subtotals")
    analyses = {
        "neighbourhoods": neighbourhoods(subtotals),
        "neighbourhood_count": neighbourhood_count(census, subtotals),
        "district_name_length": with_district_name_length(census),
        "population_totals": population_totals(subtotals),
        "totals_by_name": join_totals_by_neighbourhood_name(
            census, subtotals=subtotals
        ),
        "rows_with_group_total": with_area_total(census, subtotals=subtotals),
        "pivot_shares": women_shares_by_age(subtotals, SHARE_DISTRICTS),
    }
    write_tables(
        spark,
        {"census": census, **analyses},
        output_dir,
        partition_by={"census": AREA_KEYS},
    )
    return analyses["population_totals"]


def _read_clean_census(
    spark: SparkSession, input_dir: str, dialect: Dialect
) -> DataFrame:
    """Read and trim the register, inferring column types so that age labels such as ``110+`` are preserved.

    Area names are always returned as strings and counts as integers, regardless of the inferred types.
    """
    raw_df = read_fields(
        spark,
        input_dir,
        dialect,
        required=(*AREA_KEYS, NEIGHBOURHOOD_CODE, AGE, *COUNT_COLUMNS),
    )
    df = cast_columns(raw_df, infer_type_mapping(raw_df, ["int", "bigint"]))
    df = trim_strings(df.toDF(*(name.lower() for name in df.columns)))
    dtypes = dict(df.dtypes)
    name_casts = {name: col(name).cast("string") for name in AREA_KEYS}
    count_casts = {
        name: to_number(col(name), "bigint")
        for name in COUNT_COLUMNS
        if dtypes[name] == "string"
    }
    ordered_cols = [name for name in COLUMNS if name in dtypes] + [
        name for name in dtypes if name not in COLUMNS
    ]
    return df.withColumns(name_casts | count_casts).select(
        *map(quoted_col, ordered_cols)
    )


def _compute_subtotals(census: DataFrame) -> DataFrame:
    """Pre-aggregate the counts by all grouping keys that the analyses use.

    Age is set to null outside ``SHARE_DISTRICTS``, since only the age pivot needs it.
    """
    df = census.withColumn(AGE, when(col(DISTRICT).isin(*SHARE_DISTRICTS), col(AGE)))
    return subtotals_by(df, [*AREA_KEYS, NEIGHBOURHOOD_CODE, AGE], COUNT_COLUMNS)


def census_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all standard analyses on the delivered files and return this year's population totals."""
    return analyse_register(
        spark,
        restore_delivery(spark, data_dir),
        new_scratch_path(spark, "census-analysis"),
    )
