from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyworks.sources.files import read_lines
from tallyworks.sources.replay import range_batch_id, restore_text_files
from tallyworks.sources.workspace import materialize, shared_folder
from tests.builders import table
from tests.comparing import collect_sorted


def session_without_shared_folder(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(shared_folder(session_without_shared_folder("local[2]"))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session_without_shared_folder("yarn"))


def test_restored_files_preserve_lines_exactly(spark):
    lines_df = table(
        spark, [("\ufeffa",), ("",), (" b\t",), (" b\t",), ("\ufeffc",)], "value string"
    )
    assert collect_sorted(
        read_lines(spark, restore_text_files(lines_df)).select("value")
    ) == collect_sorted(lines_df)


def test_every_restored_file_starts_with_header(spark):
    output_dir = restore_text_files(
        spark.range(9, numPartitions=3).selectExpr("string(id) AS value"), "HEAD"
    )
    contents = [
        path.read_text().splitlines() for path in Path(output_dir).glob("part-*")
    ]
    assert {lines[0] for lines in contents} == {"HEAD"}
    assert sorted(line for lines in contents for line in lines[1:]) == list("012345678")


def test_batches_contain_whole_files_in_filename_order(spark):
    df = table(spark, [(name,) for name in "fedcbaaaaaaa"], "name string")
    batch_ids = dict(df.select("name", range_batch_id(df, "name", 3)).collect())
    assert batch_ids == {"a": 0, "b": 0, "c": 1, "d": 1, "e": 2, "f": 2}
