"""SparkSession setup for the CLI. The library itself works with any session the caller provides."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Stores streaming state, such as per-host counters, on disk instead of on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def build_session(
    master: str | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = (
        SparkSession.builder.appName("tallyworks")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording the Python call site of every column operation makes plans much slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Log lines compress well and are expensive to parse, so even a file of a few megabytes is worth splitting.
        .config("spark.sql.files.openCostInBytes", "512k")
        .config(map=dict(spark_conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
