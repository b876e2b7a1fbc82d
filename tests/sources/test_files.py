import gzip

import pytest
from pyspark.errors import AnalysisException

from tallyworks.sources import files
from tests.builders import table
from tests.comparing import final_plan, sort_rows, collect_sorted

SCHEMA = "district string, n int, name string"
KEYS = ["district", "name"]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "table"


def test_read_lines_supports_gzip_and_latin1(spark, tmp_path):
    (tmp_path / "a.log.gz").write_bytes(
        gzip.compress("año\r\n\n b \n".encode("latin-1"))
    )
    lines_df = files.read_lines(spark, str(tmp_path), "ISO-8859-1")
    assert collect_sorted(lines_df) == [
        ("a.log.gz", ""),
        ("a.log.gz", " b "),
        ("a.log.gz", "año"),
    ]


def test_csv_round_trips_special_characters_and_does_not_overwrite_by_default(
    spark, tmp_path
):
    rows = [
        (' a, "b" ', None, "c\\"),
        ("#x", 0, '\t\x01é\x00"\x00'),
        (None, None, None),
    ]
    path = str(tmp_path / "out")
    files.write_csv(table(spark, rows, SCHEMA), path)
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_csv(table(spark, [], SCHEMA), path)
    assert collect_sorted(files.read_csv(spark, path, SCHEMA)) == sort_rows(rows)


def test_overwrite_removes_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, configure, folder
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    files.write_parquet(table(spark, [("old", 1, "x")], SCHEMA), str(folder), KEYS)
    files.write_parquet(
        table(spark, [("007", 2, "a/b: %41")], SCHEMA),
        str(folder),
        KEYS,
        mode="overwrite",
    )
    stored_df = files.read_parquet(spark, str(folder), SCHEMA)
    assert stored_df.collect() == [("007", 2, "a/b: %41")]
    assert "PartitionFilters: [isnotnull(district" in final_plan(
        stored_df.filter("district = '007'")
    )


def test_large_partition_is_written_by_multiple_tasks_and_small_partition_by_one(
    spark, configure, folder
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "id", "if(id < 5, 'small', 'large') AS district"
    )
    files.write_parquet(df, str(folder), ["district"])
    assert len(list(folder.glob("district=large/*.parquet"))) >= 4
    assert len(list(folder.glob("district=small/*.parquet"))) == 1


def test_replace_partitions_overwrites_only_specified_partitions(spark, folder):
    special_name = "Ñ/1: [a]={b}*\t%"
    old_rows = [
        (special_name, 1, "closed"),
        ("emptied", 2, "x"),
        ("kept", 3, "x"),
        (None, 4, "x"),
    ]
    files.write_parquet(table(spark, old_rows, SCHEMA), str(folder), KEYS)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in folder.glob("district=kept/*/*")
    }

    new_df = table(spark, [(special_name, 5, "opened"), ("kept", 6, "x")], SCHEMA)
    files.replace_partitions(new_df, str(folder), KEYS, [special_name, "emptied"])
    stored_df = files.read_parquet(spark, str(folder), SCHEMA)
    assert collect_sorted(stored_df) == [
        (None, 4, "x"),
        ("kept", 3, "x"),
        (special_name, 5, "opened"),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in folder.glob("district=kept/*/*")
    } == original_mtimes


def test_storage_footprint_matches_data_files_on_disk(spark, folder):
    files.write_parquet(
        table(spark, [("a", 1, "x"), ("a", 2, ""), ("a", 3, None)], SCHEMA),
        str(folder),
        KEYS,
    )
    sizes = [path.stat().st_size for path in folder.rglob("*.parquet")]
    footprint_df = files.storage_footprint(
        files.read_parquet(spark, str(folder), SCHEMA)
    )
    assert footprint_df.collect() == [(3, 2, len(sizes), sum(sizes))]
