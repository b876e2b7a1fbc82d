import pytest
from pyspark.errors import AnalysisException

from tallyworks.catalog import load_duckdb_sql
from tallyworks.jobs import census_release, census_storage
from tallyworks.jobs.census_analysis import analyse_register
from tallyworks.jobs.census_revisions import (
    apply_revisions,
    compact_store,
    create_store,
    read_current_census,
    stage_revisions,
)
from tallyworks.jobs.census_validation import PASSED, QUARANTINED, validate_delivery
from tallyworks.jobs.register_load import load_register
from tallyworks.plans.census.register import HEADER, load_census
from tallyworks.sources.delimited import UnusableHeaderError
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import CENSUS, CENSUS_LINES, CENSUS_REVISIONS
from tests.builders import timestamp_at, table
from tests.comparing import assert_same_rows, duckdb_rows, collect_sorted

# Synthetic test data.
REGISTER = f"""{HEADER}
1;"CENTRO  ";"1";"PALACIO  ";"30";"10";"10";"2";"3"
2;"RETIRO  ";"1";"PACIFICO ";"30";"20";"20";"4";"3"
3;"BARAJAS ";"2";"CASCO    ";"30";"5";"30";"";"1"
1;"CENTRO  ";"1";"PALACIO  ";"110+ ";"n/a";"4";"";""
4;"VICÁLVARO";"3";"CASCO";"30";"7";"6";"1";
"""
ROW = (1, "CENTRO", 2, "SOL", 30, 4, 0, None, 1)


def test_analysis_writes_all_outputs_and_is_idempotent(spark, tmp_path):
    (tmp_path / "register.csv").write_text(REGISTER, encoding="utf-8")
    for _ in range(2):
        totals = analyse_register(
            spark, str(tmp_path / "register.csv"), str(tmp_path / "out")
        )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    assert totals.collect() == [
        ("RETIRO", "PACIFICO", 20, 20, 4, 3),
        ("CENTRO", "PALACIO", 10, 14, 2, 3),
        ("BARAJAS", "CASCO", 5, 30, 0, 1),
        ("VICÁLVARO", "CASCO", 7, 6, 1, None),
    ]
    assert (
        read_output("neighbourhoods").count(),
        read_output("neighbourhood_count").first()[0],
    ) == (4, 3)
    assert sorted(
        row.longitud for row in read_output("district_name_length").collect()
    ) == [6, 6, 6, 7, 9]
    assert (
        read_output("totals_by_name").count(),
        read_output("rows_with_group_total").count(),
    ) == (7, 5)
    assert collect_sorted(read_output("pivot_shares")) == [
        ("110+", None, 4, None, None, None, None),
        ("30", 30, 10, 20, 16.67, 50.0, 33.33),
    ]
    assert read_output("census").count() == 5
    assert (tmp_path / "out/census/desc_distrito=VICÁLVARO/desc_barrio=CASCO").is_dir()


def test_publish_writes_csv_header_and_overwrite_omits_it(spark, tmp_path):
    census = table(spark, [ROW], CENSUS.schema)
    output_dir = tmp_path / "out"

    def read_csv_lines():
        (path,) = output_dir.glob("desc_distrito=CENTRO/desc_barrio=SOL/*.csv")
        return path.read_text().splitlines()

    census_storage.publish_census_csv(census, str(output_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        census_storage.publish_census_csv(census, str(output_dir))
    assert read_csv_lines() == [
        ",".join(name for name in census.columns if not name.startswith("desc_")),
        "1,2,30,4,0,,1",
    ]
    census_storage.overwrite_census_csv(census, str(output_dir))
    assert read_csv_lines() == ["1,2,30,4,0,,1"]


def test_format_comparison_matches_files_on_disk(spark, dirty_dir, tmp_path):
    stored = duckdb_rows(load_duckdb_sql("stored_census"), dirty_dir)
    comparison = census_storage.compare_formats(
        load_census(spark, dirty_dir), str(tmp_path)
    )
    expected = []
    for file_format in ("csv", "parquet"):
        sizes = [path.stat().st_size for path in tmp_path.rglob(f"*.{file_format}")]
        expected.append(
            (
                file_format,
                len(stored),
                len({(row[1], row[3]) for row in stored}),
                len(sizes),
                sum(sizes),
            )
        )
    assert collect_sorted(comparison) == expected


def test_validation_quarantines_each_invalid_line_once_with_all_failed_rules(
    spark, tmp_path
):
    valid = '1;" CENTRO";2;"SOL ";30;4;"";0;1'
    truncated = '2;"";1;"SOL";999;-1'
    duplicate = '3;"A";1;"B";5;1;1;1;1'
    lines = [
        (0, "a", HEADER),
        (1, "a", valid),
        (2, "a", truncated),
        (3, "a", duplicate),
        (4, "b", duplicate),
    ]
    validate_delivery(table(spark, lines, CENSUS_LINES.schema), str(tmp_path))
    assert PASSED.read_output(spark, str(tmp_path)).collect() == [
        (1, "CENTRO", 2, "SOL", 30, 4, 0, 0, 1)
    ]
    assert collect_sorted(QUARANTINED.read_output(spark, str(tmp_path))) == [
        (
            "a",
            truncated,
            [
                "field_count",
                "missing_name",
                "bad_age",
                "missing_count",
                "negative_count",
            ],
        ),
        ("a", duplicate, ["repeated_cell"]),
        ("b", duplicate, ["repeated_cell"]),
    ]


def test_apply_revisions_handles_out_of_order_and_replayed_batches(
    spark, dirty_dir, tmp_path, as_if_large
):
    revisions = CENSUS_REVISIONS.load(spark, dirty_dir)
    create_store(load_census(spark, dirty_dir), str(tmp_path))
    for batch_filter in ("revision_id > 90", "revision_id <= 90", "revision_id < 10"):
        revised = apply_revisions(revisions.filter(batch_filter), str(tmp_path))
    assert_same_rows(
        revised.collect(), duckdb_rows(load_duckdb_sql("revised_census"), dirty_dir)
    )


def test_merge_is_append_only_and_invisible_until_published(spark, tmp_path):
    store = str(tmp_path)
    create_store(
        table(spark, [(section, *ROW[1:]) for section in range(40)], CENSUS.schema),
        store,
    )
    snapshot = Snapshot(spark, store)
    stage_revisions(
        snapshot,
        table(spark, [(1, timestamp_at(9), "delete", *ROW)], CENSUS_REVISIONS.schema),
    )

    published = read_current_census(Snapshot(spark, store))
    staged = read_current_census(snapshot)
    assert (published.count(), staged.count()) == (40, 39)
    assert set(published.inputFiles()) < set(staged.inputFiles())

    snapshot.publish()
    compact_store(spark, store)
    assert Snapshot(spark, store).read(CENSUS).count() == 39
    assert (
        apply_revisions(
            table(
                spark, [(2, timestamp_at(0), "upsert", *ROW)], CENSUS_REVISIONS.schema
            ),
            store,
        ).count()
        == 39
    )


def test_load_with_unusable_header_leaves_table_unchanged(spark, tmp_path):
    (tmp_path / "in").mkdir()
    header = ";".join(["Note", *reversed(HEADER.split(";"))])
    (tmp_path / "in/a.csv").write_text(header + '\n7;1;;"";4;30;SOL;2;CENTRO;1')
    stored = load_register(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    (tmp_path / "in/b.csv").write_text(HEADER.replace("DESC_BARRIO", "BARRIO"))
    with pytest.raises(UnusableHeaderError, match=r"b\.csv.*desc_barrio"):
        load_register(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (stored.columns[-1], stored.collect()) == ("Note", [(*ROW, 7)])


def test_release_enforces_primary_and_secondary_suppression(
    spark, tmp_path, monkeypatch
):
    counts = {0: (4, 4), 5: (5, 0), 10: (5, 1), 120: (0, None)}
    rows = [
        (*ROW[:4], age, men, -1, None, women) for age, (men, women) in counts.items()
    ]
    census = table(spark, rows, CENSUS.schema)
    assert [
        row[1:]
        for row in collect_sorted(
            census_release.publish_release(census, str(tmp_path / "out"))
        )
    ] == [
        ("foreign", 0, "primary", None, None),
        ("foreign", 5, "published", 0, None),
        ("foreign", 10, "primary", None, None),
        ("foreign", 100, "published", 0, None),
        ("spanish", 0, "primary", None, 14),
        ("spanish", 5, "secondary", None, 14),
        ("spanish", 10, "published", 5, 14),
        ("spanish", 100, "published", 0, 14),
    ]
    under_suppressed = census_release.protected_cells(census, threshold=2)
    monkeypatch.setattr(census_release, "protected_cells", lambda *_: under_suppressed)
    with pytest.raises(census_release.DisclosureError):
        census_release.publish_release(census, str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()
