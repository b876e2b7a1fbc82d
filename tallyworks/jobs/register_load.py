"""Load a batch of delimited files whose columns vary in order, spelling and number."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.census.terms import COLUMNS
from tallyworks.sources.delimited import (
    Dialect,
    cast_columns,
    parse_schema_types,
    infer_type_mapping,
    read_fields,
)
from tallyworks.sources.files import write_parquet
from tallyworks.sources.tables import CENSUS
from tallyworks.sources.workspace import materialize


def load_register(
    spark: SparkSession, input_dir: str, output_dir: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Load the register files into one Parquet table, overwriting any existing data, and return the table.

    The nine census columns are matched by name against each file's header. Extra columns keep their
    names, and their types are inferred. An invalid header raises an error that names the file and
    leaves the existing table unchanged.
    """
    raw_df = materialize(
        read_fields(spark, input_dir, dialect, required=COLUMNS), "register"
    )
    typed_df = cast_columns(
        raw_df,
        parse_schema_types(CENSUS.schema) | infer_type_mapping(raw_df.drop(*COLUMNS)),
    )
    write_parquet(typed_df, output_dir, mode="overwrite")
    return spark.read.schema(typed_df.schema).parquet(output_dir)
