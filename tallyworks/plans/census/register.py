"""Loaders for the population register: the stored census and new deliveries of semicolon-delimited files."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.cleaning import trim_strings
from tallyworks.plans.census.terms import AREA_KEYS, COLUMNS
from tallyworks.sources import delimited
from tallyworks.sources.replay import restore_text_files
from tallyworks.sources.tables import CENSUS, CENSUS_LINES

HEADER = ";".join(COLUMNS).upper()


def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Parse an archived delivery's data lines in the standard layout, adding typed columns and ``is_ragged``.

    The supplier encodes zero as a quoted empty field and null as an unquoted empty field.
    """
    fields = delimited.split_fields(delimited.filter_data_lines(lines, HEADER), COLUMNS)
    return delimited.cast_columns(fields, delimited.parse_schema_types(CENSUS.schema))


def read_register_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Parse the files at ``path`` like :func:`parse_register_lines`, but resolve columns by header name.

    Fails fast if any of the nine column names is missing or duplicated in a header.
    """
    records = delimited.read_records(
        spark, path, delimited.Dialect(encoding=encoding), COLUMNS
    )
    fields = records.select(
        "file_name",
        "value",
        *(f"fields.{name}" for name in COLUMNS),
        delimited.IS_RAGGED,
    )
    return delimited.cast_columns(fields, delimited.parse_schema_types(CENSUS.schema))


def read_register(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the delivered files at ``path`` into the census schema, without trimming names."""
    return read_register_lines(spark, path, encoding).select(*COLUMNS)


def restore_delivery(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived delivery in ``data_dir`` to CSV files and return their directory."""
    lines = CENSUS_LINES.load(spark, data_dir)
    return restore_text_files(lines.filter(lines.value != HEADER), HEADER)


def load_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load last year's census and trim the area names."""
    return trim_strings(CENSUS.load(spark, data_dir), AREA_KEYS)


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse this year's register directly from the archived lines and trim the area names."""
    return trim_strings(
        parse_register_lines(CENSUS_LINES.load(spark, data_dir)).select(*COLUMNS),
        AREA_KEYS,
    )


def census_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered register files as typed rows."""
    return read_register(spark, restore_delivery(spark, data_dir))


def census_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the delivered register files from their values."""
    return delimited.infer_types(
        delimited.read_fields(spark, restore_delivery(spark, data_dir))
    )


def census_trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census and trim all string columns."""
    return trim_strings(CENSUS.load(spark, data_dir))
