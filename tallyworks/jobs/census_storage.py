"""Write the census partitioned by district and neighbourhood.

Partition directories cannot distinguish an empty string from null, so both are read back as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyworks.concurrency import run_concurrently
from tallyworks.plans.census.register import load_census, load_delivery
from tallyworks.plans.census.terms import AREA_KEYS, FOCUS_DISTRICTS
from tallyworks.plans.census.totals import total_aggregates
from tallyworks.sources import files
from tallyworks.sources.tables import CENSUS
from tallyworks.sources.workspace import new_scratch_path


def write_census_parquet(census: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the census as partitioned Parquet and read it back."""
    files.write_parquet(census, path, AREA_KEYS, mode="overwrite")
    return files.read_parquet(census.sparkSession, path, CENSUS.schema)


def publish_census_csv(census: DataFrame, path: str) -> DataFrame:
    """Write the census as partitioned CSV with a header and read it back. ``path`` must not exist."""
    files.write_csv(census, path, AREA_KEYS)
    return files.read_csv(census.sparkSession, path, CENSUS.schema)


def overwrite_census_csv(census: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the census as partitioned, headerless CSV and read it back."""
    files.write_csv(census, path, AREA_KEYS, header=False, mode="overwrite")
    return files.read_csv(census.sparkSession, path, CENSUS.schema, header=False)


def replace_districts(
    delivery: DataFrame, path: str, districts: Sequence[str]
) -> DataFrame:
    """Overwrite the given district partitions of a Parquet census from ``delivery`` and return the full table.

    All existing rows in those districts are removed. Files in other districts are left untouched.
    """
    files.replace_partitions(delivery, path, AREA_KEYS, districts)
    return files.read_parquet(delivery.sparkSession, path, CENSUS.schema)


def compare_formats(census: DataFrame, output_dir: str) -> DataFrame:
    """Write the census as CSV and Parquet, and return the row, directory, file and byte counts of each."""
    writers = {"csv": overwrite_census_csv, "parquet": write_census_parquet}

    def write_and_measure(file_format: str) -> DataFrame:
        written_df = writers[file_format](census, f"{output_dir}/{file_format}")
        return files.storage_footprint(written_df).select(
            lit(file_format).alias("file_format"), "*"
        )

    csv_stats, parquet_stats = run_concurrently(
        census.sparkSession, write_and_measure, writers
    )
    return csv_stats.union(parquet_stats)


def census_write_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the census as partitioned Parquet and read it back."""
    return write_census_parquet(
        load_census(spark, data_dir), new_scratch_path(spark, "census-parquet")
    )


def census_write_csv_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the census as partitioned CSV and read it back."""
    return publish_census_csv(
        load_census(spark, data_dir), new_scratch_path(spark, "census-csv")
    )


def census_overwrite_csv_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the CSV export of last year's census with this year's register and read it back."""
    output_dir = new_scratch_path(spark, "census-csv")
    overwrite_census_csv(load_census(spark, data_dir), output_dir)
    return overwrite_census_csv(load_delivery(spark, data_dir), output_dir)


def census_replace_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the BARAJAS, CENTRO and RETIRO partitions from the delivery and return totals for all areas."""
    table_dir = new_scratch_path(spark, "census-parquet")
    write_census_parquet(load_census(spark, data_dir), table_dir)
    refreshed_df = replace_districts(
        load_delivery(spark, data_dir), table_dir, FOCUS_DISTRICTS
    )
    return refreshed_df.groupBy(*AREA_KEYS).agg(
        *total_aggregates(), count("*").alias("n_rows")
    )


def census_storage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage footprint of the partitioned census in CSV and Parquet."""
    return compare_formats(
        load_census(spark, data_dir), new_scratch_path(spark, "census-formats")
    )
