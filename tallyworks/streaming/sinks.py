"""Exactly-once streaming sinks that either append to a table or update a snapshot.

``every`` is a trigger interval such as ``"1 minute"``. Without it, a query processes all available
input and stops, which suits scheduled jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import Table


def append_to_table(
    stream: DataFrame,
    output_dir: str,
    table: Table,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append the rows to the Parquet table ``output_dir/NAME``, whose metadata log hides uncommitted batches."""
    writer = stream.writeStream.format("parquet").option(
        "path", f"{output_dir}/{table.name}"
    )
    return _start_query(writer.partitionBy(*partition_by), output_dir, every)


def update_snapshot_per_batch(
    stream: DataFrame,
    output_dir: str,
    update: Callable[[Snapshot, DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Apply each batch to the snapshot at ``output_dir`` using ``update``, then publish the snapshot.

    The batch ID is published together with its changes. This makes the sink idempotent: if Spark
    replays a batch after a restart, it is not applied twice.
    """
    snapshot = Snapshot(stream.sparkSession, output_dir)

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        last_applied = snapshot.properties.get("batch_id", -1)
        if batch_id < last_applied:
            raise RuntimeError(
                f"The saved progress in {output_dir} is older than the tables there"
            )
        if batch_id == last_applied:
            # A stateful aggregation commits its state only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        update(snapshot, batch)
        snapshot.properties["batch_id"] = batch_id
        snapshot.publish()

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(apply_once),
        output_dir,
        every,
    )


def _start_query(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output_dir}/progress").start()
