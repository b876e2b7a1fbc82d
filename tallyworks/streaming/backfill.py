"""Backfill a streaming job from the archived access log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.sources.replay import range_batch_id, replay_as_stream
from tallyworks.sources.tables import ACCESS_LOG
from tallyworks.sources.workspace import new_scratch_path

BACKFILL_BATCHES = 3


def backfill_log(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], StreamingQuery]
) -> str:
    """Replay the access log in ``data_dir`` through ``job`` in a few batches of whole files, ordered by file name.

    Returns the job's output directory.
    """
    lines = ACCESS_LOG.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    replay_as_stream(
        lines, range_batch_id(lines, "log_file", BACKFILL_BATCHES), job, output_dir
    )
    return output_dir
