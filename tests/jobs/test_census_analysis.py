import pytest

from tallyworks.jobs.census_analysis import analyse_register
from tallyworks.operators import totals
from tallyworks.plans.census.ages import women_shares_by_age
from tallyworks.plans.census.names import (
    neighbourhood_count,
    neighbourhoods,
    with_district_name_length,
)
from tallyworks.plans.census.register import HEADER
from tallyworks.plans.census.terms import COLUMNS
from tallyworks.plans.census.totals import (
    join_totals_by_neighbourhood_name,
    population_totals,
    with_area_total,
)
from tests.comparing import collect_sorted, count_scanned_rows

# Synthetic data: missing and empty names, duplicate names and codes, edge-case counts and a truncated line.
EDGE_CASE_LINES = [
    '1;"CENTRO ";1;"SOL ";30;10;10;2;3',
    '2;"CENTRO";2;"SOL";;-4;7;;',
    '3;"RETIRO";1;"SOL";30;;5;n/a;1',
    '4;"BARAJAS";3;;30;6;2;"";1',
    '5;"BARAJAS";;"  ";110+;2147483647;;1;1',
    '6;;4;"SOL";31;1;1;1;1',
    '7;" ";4;"CASCO";32;2;2;2;2',
    '8;"Centro";5;"CASCO";33;3;3;3;3',
    "9",
]
ANALYSES = {
    "neighbourhoods": neighbourhoods,
    "neighbourhood_count": neighbourhood_count,
    "district_name_length": with_district_name_length,
    "population_totals": population_totals,
    "totals_by_name": join_totals_by_neighbourhood_name,
    "rows_with_group_total": with_area_total,
    "pivot_shares": women_shares_by_age,
}


@pytest.fixture
def analyse(spark, tmp_path):
    def run(lines):
        (tmp_path / "register.csv").write_text("\n".join([HEADER, *lines]))
        return analyse_register(
            spark, str(tmp_path / "register.csv"), str(tmp_path / "out")
        )

    return run


@pytest.mark.parametrize(
    ("copies", "broadcast_bytes"), [(0, "10m"), (3, "10m"), (3, "-1")]
)
def test_outputs_match_analyses_of_unaggregated_rows(
    spark, tmp_path, configure, monkeypatch, analyse, copies, broadcast_bytes
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
            "spark.sql.files.openCostInBytes": "200",
        }
    )
    monkeypatch.setattr(totals, "ROWS_PER_PIECE", 2)
    monkeypatch.setattr(totals, "MAX_SPLIT_KEYS", 2)
    result = analyse(EDGE_CASE_LINES * copies)

    census = spark.table("trimmed_census")
    assert (census.columns, census.count()) == (
        list(COLUMNS),
        len(EDGE_CASE_LINES) * copies,
    )
    assert result.collect() == population_totals(census).collect()
    for name, analysis in ANALYSES.items():
        stored = spark.read.parquet(str(tmp_path / "out" / name))
        expected = analysis(census)
        assert (stored.dtypes, collect_sorted(stored)) == (
            expected.dtypes,
            collect_sorted(expected),
        ), name


def test_aggregations_share_a_single_scan(spark, analyse):
    lines = EDGE_CASE_LINES * 200
    # Three scans load the files, one aggregates, and four write the row-level tables.
    assert count_scanned_rows(spark, lambda: analyse(lines)) // len(lines) == 3 + 1 + 4
