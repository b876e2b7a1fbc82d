"""Ingest raw log lines into a typed table partitioned by date, quarantining invalid lines."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, trim, when, xxhash64

from tallyworks.functions.clock import format_date
from tallyworks.plans.weblog.parsing import FIELDS, FIELDS_SCHEMA, parse_strict
from tallyworks.sources.files import read_log_files, write_parquet
from tallyworks.sources.tables import ACCESS_LOG, Table
from tallyworks.sources.workspace import materialize, new_scratch_path

LOADED = "loaded"

REQUESTS = Table(
    "requests", f"line_id bigint, log_file string, {FIELDS_SCHEMA}, date string"
)
QUARANTINE = Table(
    "quarantine", "line_id bigint, log_file string, value string, outcome string"
)


class IncompleteLoadError(RuntimeError):
    """Raised when the output tables do not contain every input line exactly once."""


def ingest_log(lines_df: DataFrame, output_dir: str) -> None:
    """Append valid lines to ``output_dir/requests`` and invalid lines, with a reason, to ``output_dir/quarantine``.

    Lines whose ``line_id`` is already stored are skipped, which makes the job idempotent. Rerunning it
    on overlapping input or after a failure between the two writes does not create duplicates.
    """
    spark = lines_df.sparkSession
    min_id, max_id = lines_df.agg(F.min("line_id"), F.max("line_id")).first()
    # Parquet statistics let this filter skip files from earlier loads.
    in_id_range = col("line_id").between(min_id, max_id)

    existing_ids_df = (
        _read_stored_lines(spark, output_dir).filter(in_id_range).select("line_id")
    )
    new_df = materialize(
        with_outcomes(lines_df.join(existing_ids_df, "line_id", "left_anti")),
        "parsed-lines",
    )
    expected = _fingerprint(existing_ids_df.union(new_df.select("line_id")))
    _append_requests(new_df, output_dir)
    _append_quarantine(new_df, output_dir)

    actual = _fingerprint(_read_stored_lines(spark, output_dir).filter(in_id_range))
    if actual != expected:
        raise IncompleteLoadError(
            f"Lines {min_id} to {max_id} should give {expected}, but the tables give {actual}"
        )


def ingest_log_files(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Like :func:`ingest_log`, but read fully written text files recursively and track them by path.

    Requests are written last, so any file that appears in the requests table has been fully ingested.
    """
    ingested, quarantined = (
        table.read_output(spark, output_dir).select("log_file")
        for table in (REQUESTS, QUARANTINE)
    )
    # Materialize the small file lists so that Spark broadcasts them instead of shuffling the log lines.
    ingested, quarantined = (
        materialize(files_df.distinct(), "files")
        for files_df in (ingested, quarantined)
    )
    new_df = materialize(
        with_outcomes(
            read_log_files(spark, input_dir).join(ingested, "log_file", "anti")
        ),
        "parsed-lines",
    )
    _append_quarantine(new_df.join(quarantined, "log_file", "anti"), output_dir)
    _append_requests(new_df, output_dir)


def with_outcomes(lines_df: DataFrame) -> DataFrame:
    """Parse lines strictly and add ``date`` and ``outcome``. Only rejected lines keep their raw ``value``."""
    outcome = (
        when(col("timestamp").isNotNull(), LOADED)
        .when(trim("value") == "", "blank")
        .when(col("status").isNull(), "malformed")
        .otherwise("bad_time")
    )
    raw_text = when(col("timestamp").isNull(), col("value"))
    return parse_strict(lines_df).withColumns(
        {"date": format_date("timestamp"), "outcome": outcome, "value": raw_text}
    )


def ingest_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the stored lines by log file and outcome."""
    return (
        _read_stored_lines(spark, output_dir)
        .groupBy("log_file", "outcome")
        .agg(count("*").alias("n_lines"))
    )


def _append_requests(parsed_df: DataFrame, output_dir: str) -> None:
    valid_df = parsed_df.filter(col("outcome") == LOADED).select(
        "line_id", "log_file", *FIELDS, "date"
    )
    write_parquet(valid_df, f"{output_dir}/{REQUESTS.name}", ["date"], mode="append")


def _append_quarantine(parsed_df: DataFrame, output_dir: str) -> None:
    invalid_df = parsed_df.filter(col("outcome") != LOADED).select(
        "line_id", "log_file", "value", "outcome"
    )
    write_parquet(
        invalid_df.hint("rebalance"), f"{output_dir}/{QUARANTINE.name}", mode="append"
    )


def _read_stored_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    loaded_df = REQUESTS.read_output(spark, output_dir).select(
        "line_id", "log_file", lit(LOADED)
    )
    return (
        QUARANTINE.read_output(spark, output_dir)
        .select("line_id", "log_file", "outcome")
        .union(loaded_df)
    )


def _fingerprint(lines_df: DataFrame) -> Row:
    """Return a row count and checksum for comparing sets of lines without shuffling their IDs."""
    return lines_df.agg(
        count("*").alias("lines"), bit_xor(xxhash64("line_id")).alias("checksum")
    ).first()


def log_ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log and return per-file counts of loaded lines and of quarantined lines by reason."""
    output_dir = new_scratch_path(spark, "log-ingest")
    ingest_log(ACCESS_LOG.load(spark, data_dir), output_dir)
    return ingest_outcomes(spark, output_dir)
