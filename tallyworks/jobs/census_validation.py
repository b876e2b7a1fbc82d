"""Run row-level data quality checks on a register delivery before it is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    split,
    when,
)

from tallyworks.operators.cleaning import trim_strings
from tallyworks.plans.census.register import parse_register_lines
from tallyworks.plans.census.terms import (
    AGE,
    AREA_KEYS,
    CELL_KEYS,
    COLUMNS,
    COUNT_COLUMNS,
    OLDEST_PLAUSIBLE_AGE,
    SECTION,
)
from tallyworks.sources.delimited import IS_RAGGED
from tallyworks.sources.files import write_parquet
from tallyworks.sources.tables import CENSUS, CENSUS_LINES, Table
from tallyworks.sources.workspace import materialize, new_scratch_path

PASSED = Table("checked/verdict=passed", CENSUS.schema)
QUARANTINED = Table(
    "checked/verdict=quarantined",
    "file_name string, value string, broken_rules array<string>",
)

# Maps each rule name to a SQL predicate that is true when a parsed line violates the rule.
RULES = {
    "field_count": IS_RAGGED,
    "missing_section": f"{SECTION} IS NULL",
    # A name delivered as a quoted empty field is parsed as '0'.
    "missing_name": " OR ".join(
        f"coalesce({name}, '') IN ('', '0')" for name in AREA_KEYS
    ),
    "bad_age": f"{AGE} IS NULL OR {AGE} NOT BETWEEN 0 AND {OLDEST_PLAUSIBLE_AGE}",
    "missing_count": " OR ".join(f"{count_col} IS NULL" for count_col in COUNT_COLUMNS),
    "negative_count": " OR ".join(f"{count_col} < 0" for count_col in COUNT_COLUMNS),
    "repeated_cell": "lines_in_cell > 1",
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines as typed, trimmed rows with a ``broken_rules`` array, which is null for valid rows.

    ``lines`` can be archived raw lines or the output of ``read_register_lines``, already parsed by header.
    """
    parsed_df = trim_strings(
        lines if IS_RAGGED in lines.columns else parse_register_lines(lines), AREA_KEYS
    )
    key_counts = parsed_df.groupBy(*CELL_KEYS).agg(count("*").alias("lines_in_cell"))
    # Materialize the duplicate keys so Spark can broadcast them when there are few. When there are
    # many, it can still split a skewed join partition for a hot key.
    duplicate_keys = materialize(
        key_counts.filter(RULES["repeated_cell"]), "repeated-cells"
    )
    violations = concat_ws(
        ",", *(when(expr(condition), rule) for rule, condition in RULES.items())
    )
    return (
        parsed_df.join(duplicate_keys, list(CELL_KEYS), "left")
        .select(
            *lines.drop(*COLUMNS, IS_RAGGED).columns,
            *COLUMNS,
            violations.alias("broken_rules"),
        )
        .withColumn(
            "broken_rules", when(col("broken_rules") != "", split("broken_rules", ","))
        )
    )


def validate_delivery(lines: DataFrame, output_dir: str) -> DataFrame:
    """Split the data lines into two tables under ``output_dir/checked`` and return the failure count per rule.

    ``verdict=passed`` is a typed census table. ``verdict=quarantined`` has one row per invalid line,
    with its file name, raw text and all violated rules. Both are produced by a single write, which
    overwrites existing output.
    """
    is_invalid = col("broken_rules").isNotNull()
    validated_df = validate_lines(lines).select(
        *COLUMNS,
        *(
            when(is_invalid, col(name)).alias(name)
            for name in ("file_name", "value", "broken_rules")
        ),
        when(is_invalid, "quarantined").otherwise("passed").alias("verdict"),
    )
    write_parquet(
        validated_df,
        f"{output_dir}/checked",
        ["verdict"],
        mode="overwrite",
        gather=False,
    )

    passed_df, quarantined_df = (
        table.read_output(lines.sparkSession, output_dir)
        for table in (PASSED, QUARANTINED)
    )
    failure_counts = [
        count_if(array_contains("broken_rules", rule)).alias(rule) for rule in RULES
    ]
    totals = quarantined_df.unionByName(passed_df, allowMissingColumns=True).agg(
        count("*").alias("n_checked"), *failure_counts
    )
    return totals.unpivot("n_checked", None, "rule", "n_failed").select(
        "rule", "n_failed", "n_checked"
    )


def census_validate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered lines and return the failure count per rule."""
    lines = CENSUS_LINES.load(spark, data_dir)
    return validate_delivery(lines, new_scratch_path(spark, "census-validation"))
