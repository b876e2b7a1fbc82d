"""Parse raw access log lines into seven typed fields.

The expected format is ``host ident user [time -hhmm] "method resource protocol" status size``. Timestamps
stay in server local time, with the offset dropped. Unparseable timestamps and sizes become null.
"""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from tallyworks.functions.clock import parse_log_time
from tallyworks.functions.columns import evaluate_once
from tallyworks.functions.text import recode, to_number
from tallyworks.sources.tables import ACCESS_LOG

FIELDS = ("host", "timestamp", "method", "resource", "protocol", "status", "size")
TEXT_FIELDS = ("host", "method", "resource", "protocol")
FIELDS_SCHEMA = "host string, timestamp timestamp_ntz, method string, resource string, protocol string, status int, size int"

# Matches a well-formed line. The only capture group is the timestamp.
WELL_FORMED_LINE_PATTERN = (
    r'\A\S+ \S+ \S+ \[([\w:/]+)\s-\d{4}\] "\S+ \S+ \w+/\S*" \d{3} \S+\z'
)
# Defaults for the string fields of a rejected line; its other fields are null.
REJECTED_TEXT_DEFAULTS = {
    "host": "",
    "method": "Unknown",
    "resource": "",
    "protocol": "Unknown",
}
# Maps misspelled protocols to their canonical names.
PROTOCOL_ALIASES = {"HTTP/V1.0": "HTTP/1.0"}

# Per-field regexes for the lenient parser, which uses the first match.
FIELD_PATTERNS = {
    "host": r"\A(\S+) ",
    "timestamp": r"\[([\w:/]+)\s-\d{4}\]",
    "method": r'"(\S+) ',
    "resource": r'"\S+ (\S+)',
    "status": r" (\d{3}) ",
}


def parse_strict(lines_df: DataFrame) -> DataFrame:
    """Add the seven fields parsed from ``value``, requiring the whole line to match the log format.

    No rows are dropped: malformed lines are marked as rejected by a null status.
    """
    return _with_matched_time(lines_df).withColumns(_strict_fields()).drop("_time")


def accepted_requests(lines_df: DataFrame) -> DataFrame:
    """Parse lines as in :func:`parse_strict`, filtering out rejected lines."""
    return (
        _with_matched_time(lines_df)
        .filter(col("_time") != "")
        .withColumns(_strict_fields())
        .drop("_time")
    )


def timed_requests(lines_df: DataFrame) -> DataFrame:
    """Apply :func:`parse_strict` and keep only rows with a non-null timestamp."""
    parsed_df = parse_strict(lines_df).withColumn(
        "timestamp", evaluate_once(col("timestamp"))
    )
    return parsed_df.filter(col("timestamp").isNotNull())


def requests_with_status(lines_df: DataFrame, status: int) -> DataFrame:
    """Apply :func:`parse_strict` to lines with the given status. A substring prefilter avoids parsing the rest."""
    candidates_df = lines_df.filter(col("value").contains(f'" {status:03d} '))
    return parse_strict(candidates_df).filter(col("status") == status)


def parse_lenient(lines_df: DataFrame) -> DataFrame:
    """Add the seven fields, extracting each from ``value`` independently so malformed lines are partially parsed.

    Missing string fields are empty and other missing fields are null. Values are not normalized.
    """
    raw_timestamp = regexp_extract("value", FIELD_PATTERNS["timestamp"], 1)
    return (
        lines_df.withColumn("_time", evaluate_once(raw_timestamp))
        .withColumns(_lenient_fields())
        .drop("_time")
    )


def _with_matched_time(lines_df: DataFrame) -> DataFrame:
    """Add ``_time``: the raw timestamp for well-formed lines, or an empty string otherwise."""
    return lines_df.withColumn(
        "_time", evaluate_once(regexp_extract("value", WELL_FORMED_LINE_PATTERN, 1))
    )


@functools.cache
def _strict_fields() -> dict[str, Column]:
    # Once a line has matched, extract its fields as space-delimited tokens. This is several times cheaper
    # than one regex per field, and Spark prunes the columns that a query does not use.
    def get_token_from_end(position: int) -> Column:
        return substring_index(substring_index("value", " ", -position), " ", 1)

    field_exprs = {
        "host": substring_index("value", " ", 1),
        "timestamp": parse_log_time(col("_time")),
        "method": substr(get_token_from_end(5), lit(2)),
        "resource": get_token_from_end(4),
        "protocol": recode(
            substring_index(substring_index("value", " ", -3), '" ', 1),
            PROTOCOL_ALIASES,
        ),
        "status": get_token_from_end(2).try_cast("int"),
        "size": to_number(substring_index("value", " ", -1)),
    }
    is_accepted = col("_time") != ""
    return {
        name: when(is_accepted, field_exprs[name]).otherwise(
            REJECTED_TEXT_DEFAULTS.get(name)
        )
        for name in FIELDS
    }


@functools.cache
def _lenient_fields() -> dict[str, Column]:
    regex_exprs = {
        name: regexp_extract("value", pattern, 1)
        for name, pattern in FIELD_PATTERNS.items()
    }
    # The protocol is the token before the first closing quote, and the size is the last token. Substring
    # extraction is much cheaper than a regex search, which would be quadratic on a very long resource.
    token_before_quote = substring_index(substring_index("value", '" ', 1), " ", -1)
    protocol = regexp_extract(token_before_quote, r"(?<!\S)\S*\z", 0)
    field_exprs = regex_exprs | {
        "timestamp": parse_log_time(col("_time")),
        "protocol": when(col("value").contains('" '), protocol).otherwise(""),
        "status": nullif(regex_exprs["status"], lit("")).cast("int"),
        "size": when(
            col("value").contains(" "), to_number(substring_index("value", " ", -1))
        ),
    }
    return {name: field_exprs[name] for name in FIELDS}


def log_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into seven typed fields with the strict parser."""
    return parse_strict(ACCESS_LOG.load(spark, data_dir)).select("line_id", *FIELDS)


def log_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line with the lenient parser, recovering as many fields as possible."""
    return parse_lenient(ACCESS_LOG.load(spark, data_dir)).select("line_id", *FIELDS)
