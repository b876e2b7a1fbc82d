"""Data quality checks for log file delivery and parser coverage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    lit,
    nullif,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tallyworks.functions.clock import to_date
from tallyworks.operators.grouping import sum_by
from tallyworks.plans.weblog.parsing import (
    FIELDS,
    TEXT_FIELDS,
    parse_lenient,
    parse_strict,
)
from tallyworks.sources.tables import ACCESS_LOG

# Matches a daily log file name. The only capture group is the date.
DAILY_FILE_PATTERN = r"\Aaccess-((?!0000)\d{4}-\d\d-\d\d)\.log\z"

_OUTCOMES = {
    "n_same": "accepted AND went_well",
    "n_different": "accepted AND NOT went_well",
    "n_salvaged": "NOT accepted AND went_well",
    "n_lost": "NOT accepted AND NOT went_well",
}


def file_day() -> Column:
    """Extract the date from the ``log_file`` name; null if the name does not match or the date is invalid."""
    return nullif(regexp_extract("log_file", DAILY_FILE_PATTERN, 1), lit("")).try_cast(
        "date"
    )


def delivery_audit(lines_df: DataFrame) -> DataFrame:
    """Count total, duplicate and late-arriving lines (dated before the file's date) for each log file.

    A line's first occurrence, in file name order, is the original. Lines are compared by SHA-256 digest to
    avoid shuffling or sorting raw text, and are deduplicated within each file before the shuffle. The first
    file only needs to be determined for the few digests that appear in multiple files.
    """
    # Non-nullable columns stop Spark from adding null filters, so all consumers of the digests reuse one shuffle.
    digest = coalesce(unhex(sha2("value", 256)), lit(b""))
    digests_df = lines_df.select(
        digest.alias("digest"), coalesce("log_file", lit("")).alias("log_file")
    ).distinct()
    multi_file_digests_df = digests_df.groupBy("digest").count().filter("count > 1")
    first_file = F.min("log_file").over(Window.partitionBy("digest"))
    occurrences_df = digests_df.join(
        multi_file_digests_df, "digest", "left_semi"
    ).withColumn("first_file", first_file)
    duplicates_df = occurrences_df.filter("log_file != first_file").selectExpr(
        "log_file", "-1"
    )
    originals_df = sum_by(
        digests_df.selectExpr("log_file", "1 AS n").union(duplicates_df),
        ["log_file"],
        {"n_originals": "n"},
    )

    days_late = greatest(datediff(file_day(), "day"), lit(0))
    file_stats_df = (
        parse_strict(lines_df)
        .groupBy("log_file", to_date("timestamp").alias("day"))
        .count()
        .withColumn("days_late", when(file_day().isNotNull(), days_late))
        .groupBy("log_file")
        .agg(
            F.sum("count").alias("n_lines"),
            F.sum((col("days_late") > 0).cast("int") * col("count")).alias("n_late"),
            F.max("days_late").alias("max_days_late"),
        )
    )
    duplicate_count = col("n_lines") - zeroifnull("n_originals")
    return file_stats_df.join(originals_df, "log_file", "left").select(
        "log_file",
        "n_lines",
        duplicate_count.alias("n_repeats"),
        "n_late",
        "max_days_late",
    )


def parser_comparison(lines_df: DataFrame) -> DataFrame:
    """Count, per field, parser agreement on accepted lines and lenient recovery on rejected lines.

    Each line is reduced to eight boolean flags, so the log aggregates to at most 256 combinations
    before being unpivoted by field.
    """
    parsed_df = parse_lenient(
        parse_strict(lines_df).select("value", struct(*FIELDS).alias("strict"))
    )
    is_accepted = col("strict.status").isNotNull()

    def is_matched_or_recovered(field: str) -> Column:
        lenient_col = col(field)
        is_present = (
            lenient_col != "" if field in TEXT_FIELDS else lenient_col.isNotNull()
        )
        return (
            when(is_accepted, lenient_col.eqNullSafe(col(f"strict.{field}")))
            .otherwise(is_present)
            .alias(field)
        )

    flag_counts_df = parsed_df.groupBy(
        is_accepted.alias("accepted"), *map(is_matched_or_recovered, FIELDS)
    ).count()
    # A zero-count placeholder row keeps every field in the result even when the input is empty.
    placeholder_df = lines_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS count"
    )
    return (
        flag_counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .unpivot(["accepted", "count"], FIELDS, "field", "went_well")
        .groupBy("field")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in _OUTCOMES.items()
            )
        )
    )


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and late-arriving line counts for each delivered log file."""
    return delivery_audit(ACCESS_LOG.load(spark, data_dir))


def log_parser_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the strict and lenient parsers differ, and what the lenient parser recovers."""
    return parser_comparison(ACCESS_LOG.load(spark, data_dir))
