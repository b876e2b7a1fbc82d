"""Scratch directories on storage that is shared by all executors and survives executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _local_temp_folder()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{shared_folder(spark)}/tallyworks-{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch path and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for planning downstream joins.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
