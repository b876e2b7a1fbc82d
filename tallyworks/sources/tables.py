"""Tables with explicit schemas. The five input tables are stored as ``NAME.parquet`` in one data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyworks.sources import folders
from tallyworks.sources.files import read_parquet, read_parquet_stream


class Table(NamedTuple):
    """A table's name and DDL schema."""

    name: str
    schema: str

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``. The explicit schema avoids scanning Parquet footers."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def watch(
        self, spark: SparkSession, inbox: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of Parquet files arriving in ``inbox``."""
        return read_parquet_stream(spark, inbox, self.schema, batch_bytes)

    def read_output(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read a job's output from ``output_dir/NAME``, or return an empty DataFrame if it does not exist yet."""
        path = f"{output_dir}/{self.name}"
        return (
            read_parquet(spark, path, self.schema)
            if folders.exists(spark, path)
            else self.empty(spark)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(self.schema)
        ]
        return spark.range(0).select(*null_cols).limit(0)


ACCESS_LOG = Table("access_log", "line_id bigint, log_file string, value string")
HOST_LABELS = Table(
    "host_labels", "host string, is_robot boolean, labelled_at timestamp_ntz"
)
CENSUS = Table(
    "census",
    "cod_seccion bigint, desc_distrito string, cod_barrio int, desc_barrio string, cod_edad_int int, "
    "espanoleshombres int, espanolesmujeres int, extranjeroshombres int, extranjerosmujeres int",
)
CENSUS_LINES = Table("census_lines", "line_id bigint, file_name string, value string")
CENSUS_REVISIONS = Table(
    "census_revisions",
    f"revision_id bigint, issued_at timestamp_ntz, change_type string, {CENSUS.schema}",
)
