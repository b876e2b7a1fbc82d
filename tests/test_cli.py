"""Smoke tests that run each CLI command on a small input."""

import shutil

import pytest

from tallyworks.cli import main
from tallyworks.plans.census.register import HEADER
from tallyworks.sources.delimited import UnusableHeaderError
from tallyworks.sources.snapshots import Snapshot
from tallyworks.streaming.counters import TOP_HOSTS
from tallyworks.streaming.revisions import read_current_totals
from tests.builders import line


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_queries_are_listed_printed_and_written(spark, run, small_dir, tmp_path):
    assert "log_top_hosts: The twenty most active client hosts." in run("list")
    assert "n_neighbourhoods" in run("query", "census_neighbourhood_count", small_dir)
    run("query", "log_top_hosts", small_dir, "--output", tmp_path / "hosts")
    assert spark.read.parquet(str(tmp_path / "hosts")).count() == 20
    with pytest.raises(SystemExit):
        run("query", "no_such_query", small_dir)


def test_log_commands(run, dirty_dir, tmp_path):
    log_path = tmp_path / "access.log"
    log_path.write_text(line() + "\n")
    assert "a.example" in run("traffic-reports", log_path, tmp_path / "reports")
    assert "HTTP/1.0" in run("export-log", log_path, tmp_path / "export")
    assert (
        run("merge-daily-totals", log_path, tmp_path / "totals")
        == "Loaded 1 new files\n"
    )
    assert "malformed" in run("ingest-log", dirty_dir, tmp_path / "table")


def test_register_commands(spark, run, tmp_path):
    register_path = tmp_path / "register.csv"
    register_path.write_bytes(
        f'{HEADER}\n1;"CAÑADA";1;"SOL";30;1;2;3;4\n'.encode("latin-1")
    )
    assert "CAÑADA" in run(
        "analyse-register", register_path, tmp_path / "out", "--encoding", "ISO-8859-1"
    )
    register_path.write_text(
        f'{HEADER}\n1;"CAÑADA ";1;"LUNA";30;1;2;3;4\n', encoding="utf-8"
    )
    assert "repeated_cell" in run(
        "validate-register", register_path, tmp_path / "checked"
    )
    run("replace-districts", register_path, tmp_path / "out/census", "CAÑADA")
    assert [
        row.desc_barrio
        for row in spark.read.parquet(str(tmp_path / "out/census")).collect()
    ] == ["LUNA"]


def test_store_commands(run, small_dir, tmp_path):
    run("apply-revisions", small_dir, tmp_path)
    run("compact", tmp_path)
    assert f"{tmp_path}/census/0000000001-" in run("superseded", tmp_path)


def test_stream_commands(spark, run, small_dir, tmp_path):
    for name in ("access_log", "census_revisions"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / name)
    run("stream-log", "top-hosts", tmp_path / "access_log", tmp_path / "hosts")
    run(
        "stream-revisions",
        small_dir,
        tmp_path / "census_revisions",
        tmp_path / "totals",
    )
    assert Snapshot(spark, str(tmp_path / "hosts")).read(TOP_HOSTS).count() == 20
    assert read_current_totals(spark, str(tmp_path / "totals")).count() > 0


def test_text_logs_with_same_filename_are_loaded_once_per_server(spark, run, tmp_path):
    log_dir = tmp_path / "logs"
    for server in ("web1", "web 2+"):
        (log_dir / server).mkdir(parents=True)
        (log_dir / server / "access.log").write_text(f"{line()}\n\n")
        assert (
            run("merge-daily-totals", log_dir, tmp_path / "totals")
            == "Loaded 1 new files\n"
        )
        run("ingest-log", log_dir, tmp_path / "table", "--text")
        traffic_output = run("follow-servers", log_dir, tmp_path / "servers")
    assert [
        spark.read.parquet(str(tmp_path / "table" / name)).count()
        for name in ("requests", "quarantine")
    ] == [2, 2]
    assert (
        traffic_output.count("| loaded|2024-03-10|      1|   10|")
        == traffic_output.count("web 2+")
        == 2
    )
    run(
        "stream-log",
        "top-hosts",
        log_dir,
        tmp_path / "hosts",
        "--text",
        "--batch-bytes",
        10,
    )
    hosts_snapshot = Snapshot(spark, str(tmp_path / "hosts"))
    assert (hosts_snapshot.version, hosts_snapshot.read(TOP_HOSTS).count()) == (2, 2)


def test_register_commands_map_columns_by_name_and_reject_invalid_header(
    spark, run, tmp_path
):
    register_path = tmp_path / "register.csv"
    census_path = tmp_path / "census"
    register_path.write_text(
        ";".join(reversed(HEADER.split(";"))) + "\n4;3;2;1;30;SOL;1;CENTRO;9\n"
    )
    assert run("load-register", register_path, tmp_path / "loaded") == "Stored 1 rows\n"
    assert "DESC_BARRIO" in run("profile-csv", register_path)
    run("validate-register", register_path, tmp_path / "checked")
    assert (
        spark.read.parquet(str(tmp_path / "checked/checked")).first().verdict
        == "passed"
    )
    run("replace-districts", register_path, census_path, "CENTRO")
    register_path.write_text("a;b\n1;2\n")
    with pytest.raises(UnusableHeaderError):
        run("replace-districts", register_path, census_path, "CENTRO")
    assert spark.read.parquet(str(census_path)).select(
        "cod_seccion", "desc_barrio"
    ).collect() == [(9, "SOL")]


def test_totals_release_and_archive_commands(run, small_dir, tmp_path):
    assert "partition_rows" in run("population-totals", small_dir, "--cache")
    assert "primary" in run("release-census", small_dir, tmp_path / "release")
    (tmp_path / "access.log").write_text(line())
    run("archive-log", tmp_path / "access.log", tmp_path / "archive")
    assert "expired" in run("maintain-archive", tmp_path / "archive", "2025-01-01")
