import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyworks.operators.cleaning import trim_strings
from tallyworks.operators.placement import cached, run_sql
from tests.builders import table


def test_trim_strings_removes_only_spaces_from_selected_columns(spark):
    df = table(
        spark, [(" a b ", 1, " \tc\xa0 "), ("  ", 2, None)], "x string, n int, y string"
    )
    assert trim_strings(df).collect() == [("a b", 1, "\tc\xa0"), ("", 2, None)]
    assert trim_strings(df, ["y"]).collect() == [
        (" a b ", 1, "\tc\xa0"),
        ("  ", 2, None),
    ]


def test_cached_partitions_by_key_and_unpersists_on_error(spark, as_if_large):
    df = spark.range(100).withColumn("key", col("id") % 5)
    with pytest.raises(ZeroDivisionError), cached(
        df, distribute_by=["key"]
    ) as cached_df:
        assert cached_df.storageLevel.useMemory
        assert cached_df.select("key", spark_partition_id()).distinct().count() == 5
        raise ZeroDivisionError
    assert not cached_df.storageLevel.useMemory
    assert cached_df.count() == 100


def test_run_sql_registers_and_queries_named_views(spark):
    assert (
        run_sql(spark, "SELECT sum(id) FROM numbers", numbers=spark.range(4)).first()[0]
        == 6
    )
    assert spark.table("numbers").count() == 4
