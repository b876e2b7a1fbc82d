"""Build the nine standard traffic reports from raw log files."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import NumericType

from tallyworks.operators.ranking import with_running_totals
from tallyworks.plans.weblog.parsing import FIELDS, parse_strict
from tallyworks.plans.weblog.reports import STANDARD_REPORTS, Report, traffic_reports
from tallyworks.sources.files import read_lines, write_tables
from tallyworks.sources.replay import restore_text_files
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.sources.workspace import new_scratch_path

RAW_PREVIEW_ROWS = 3
PARSED_PREVIEW_ROWS = 20


def write_traffic_reports(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Parse the log files strictly, write each report to ``output_dir/NAME`` and return the reports by name.

    ``raw_preview`` and ``parsed_preview`` each contain a few rows for spot-checking the input.
    """
    lines_df = read_lines(spark, input_dir).select("value")
    previews = {
        "raw_preview": _preview(lines_df, RAW_PREVIEW_ROWS),
        "parsed_preview": _preview(
            parse_strict(lines_df).select(*FIELDS), PARSED_PREVIEW_ROWS
        ),
    }
    return write_tables(
        spark, traffic_reports(parse_strict(lines_df)) | previews, output_dir
    )


def build_report_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all standard reports into one table with columns ``report``, ``position``, ``item`` and ``measure``."""

    def normalize_report(report: Report) -> DataFrame:
        report_df = tables[report.name]
        is_numeric = isinstance(report_df.schema[report.key].dataType, NumericType)
        return report_df.selectExpr(
            f"'{report.name}' AS report",
            f"CAST({report.key} AS string) AS item",
            f"{report.key if is_numeric else 'NULL'} AS item_number",
            f"{report.measure} AS measure",
        )

    combined_df = functools.reduce(
        DataFrame.unionByName, map(normalize_report, STANDARD_REPORTS)
    )
    order_by = [desc("measure"), "item_number", "item"]
    ranked_df = with_running_totals(
        combined_df, order_by, {"position": lit(1)}, within=["report"]
    )
    return ranked_df.select("report", col("position").cast("int"), "item", "measure")


def _preview(df: DataFrame, n_rows: int) -> DataFrame:
    """Collect ``n_rows`` into a new DataFrame. This reads only the first files; a direct write would open them all."""
    return df.sparkSession.createDataFrame(df.limit(n_rows).toArrow(), df.schema)


def log_traffic_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine traffic reports from log files and return them as one table."""
    log_dir = restore_text_files(ACCESS_LOG.load(spark, data_dir))
    return build_report_overview(
        write_traffic_reports(
            spark, log_dir, new_scratch_path(spark, "traffic-reports")
        )
    )
