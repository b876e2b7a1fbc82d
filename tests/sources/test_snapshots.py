import pytest
from pyspark.sql.functions import col

from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import Table
from tests.builders import table
from tests.comparing import collect_sorted

NUMBERS = Table("numbers", "day int, n int")


@pytest.fixture
def store(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.replace_partitions(
        NUMBERS, [], table(spark, [(1, 1), (2, 2), (3, 3)], NUMBERS.schema), col("day")
    )
    snapshot.publish()
    return str(tmp_path)


def test_new_store_is_empty(spark, tmp_path):
    empty_df = Snapshot(spark, str(tmp_path / "new")).read(NUMBERS)
    assert (empty_df.dtypes, empty_df.collect()) == ([("day", "int"), ("n", "int")], [])


def test_changes_are_visible_only_after_publish(spark, store):
    snapshot = Snapshot(spark, store)
    snapshot.replace_partitions(
        NUMBERS,
        ["2", "3"],
        table(spark, [(2, 20), (4, 40)], NUMBERS.schema),
        col("day"),
    )
    assert collect_sorted(Snapshot(spark, store).read(NUMBERS)) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert Snapshot(spark, store).superseded_paths() == []

    snapshot.publish()
    latest = Snapshot(spark, store)
    assert collect_sorted(latest.read(NUMBERS)) == [(1, 1), (2, 20), (4, 40)]
    assert collect_sorted(latest.read(NUMBERS, ["4", "9"])) == [(4, 40)]
    assert [path.rsplit("/", 1)[1] for path in latest.superseded_paths()] == [
        "0000000001.json",
        "part=2",
        "part=3",
    ]


def test_replace_partitions_rejects_overwrite_of_unspecified_partition(spark, store):
    with pytest.raises(ValueError, match="not replaced"):
        Snapshot(spark, store).replace_partitions(
            NUMBERS, ["2"], table(spark, [(1, 0)], NUMBERS.schema), col("day")
        )


def test_second_concurrent_writer_fails_to_publish(spark, store):
    first = Snapshot(spark, store)
    second = Snapshot(spark, store)
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


def test_appends_are_read_with_their_partition_and_compacted_at_threshold(spark, store):
    snapshot = Snapshot(spark, store)
    snapshot.append_partitions(
        NUMBERS, table(spark, [(2, 20)], NUMBERS.schema), col("day")
    )
    assert snapshot.merge_appends(NUMBERS) == []
    assert snapshot.merge_appends(NUMBERS, at_least=2) == ["2"]
    assert collect_sorted(snapshot.read(NUMBERS, ["2"])) == [(2, 2), (2, 20)]
    assert len(snapshot.read(NUMBERS).inputFiles()) == 3
