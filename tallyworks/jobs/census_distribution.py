"""Repartition the census by area, cache it and report partition skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, struct

from tallyworks.operators.placement import cached
from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.terms import AREA_KEYS
from tallyworks.plans.census.totals import total_aggregates
from tallyworks.sources.workspace import materialize


def repartition_and_aggregate(census: DataFrame) -> DataFrame:
    """Repartition a trimmed census by area, cache and aggregate it, then unpersist it and recount the rows.

    Returns each area's totals, ``n_rows``, ``partition_id``, ``partition_rows`` (all rows in that partition)
    and ``n_rows_released`` (its row count after unpersisting). An area never spans partitions, so a large
    area produces a large task; use the report to check for skew. ``population_totals`` does not need
    this partitioning.
    """
    with cached(census, distribute_by=AREA_KEYS) as df:
        by_area = df.withColumn("partition_id", spark_partition_id()).groupBy(
            *AREA_KEYS
        )
        totals = by_area.agg(
            *total_aggregates(),
            count("*").alias("n_rows"),
            F.min("partition_id").alias("partition_id")
        )
        totals = materialize(totals, "distributed-totals")
    join_key = struct(*AREA_KEYS).alias("area")
    uncached_counts = (
        df.groupBy(*AREA_KEYS)
        .agg(count("*").alias("n_rows_released"))
        .select(join_key, "n_rows_released")
    )
    totals = totals.withColumn(
        "partition_rows", F.sum("n_rows").over(Window.partitionBy("partition_id"))
    )
    return totals.select("*", join_key).join(uncached_counts, "area").drop("area")


def census_distribute_cache_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's population totals and partition ID from a repartitioned, cached census."""
    return repartition_and_aggregate(load_census(spark, data_dir))
