"""Test census analyses against hand-computed results."""

from tallyworks.jobs.census_distribution import repartition_and_aggregate
from tallyworks.catalog import load_duckdb_sql
from tallyworks.plans.census.ages import age_indicators, census_pivot_all_districts
from tallyworks.plans.census.changes import population_projection, reassigned_sections
from tallyworks.plans.census.nationality import segregation_index
from tallyworks.plans.census.register import load_census
from tallyworks.plans.census.totals import population_totals
from tallyworks.sources.tables import CENSUS
from tests.builders import table
from tests.comparing import duckdb_rows, collect_sorted


def row(section=1, district="D", name="N", age=30, spanish=0, foreign=0):
    return (section, district, 1, name, age, spanish, None, foreign, -1)


def census(spark, *rows):
    return table(spark, rows, CENSUS.schema)


def test_repartitioning_and_caching_preserve_totals(spark, dirty_dir):
    census_df = load_census(spark, dirty_dir)
    totals_df = population_totals(census_df)
    report_df = repartition_and_aggregate(census_df)
    assert collect_sorted(report_df.select(totals_df.columns)) == collect_sorted(
        totals_df
    )
    assert repartition_and_aggregate(census_df.limit(0)).collect() == []
    areas = report_df.collect()
    for area in areas:
        assert area.n_rows_released == area.n_rows
        assert area.partition_rows == sum(
            other.n_rows for other in areas if other.partition_id == area.partition_id
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_all_districts_pivot_matches_duckdb_with_sorted_columns(spark, dirty_dir):
    query = f"SELECT cod_edad_int, desc_distrito, sum(espanolesmujeres) FROM ({load_duckdb_sql('trimmed_census')})"
    cells = {
        (age, district): women
        for age, district, women in duckdb_rows(f"{query} GROUP BY ALL", dirty_dir)
    }
    ages, districts = ([None, *sorted(set(keys) - {None})] for keys in zip(*cells))
    expected = [
        (age, *(cells.get((age, district)) for district in districts)) for age in ages
    ]
    assert census_pivot_all_districts(spark, dirty_dir).collect() == expected


def test_median_age_is_first_age_where_cumulative_population_reaches_half(spark):
    census_df = census(
        spark,
        row(age=5),
        row(age=15, spanish=2),
        row(age=16, foreign=1),
        row(age=70, spanish=1),
    )
    assert age_indicators(census_df).collect() == [("D", "N", 4, 29.0, 15, 300.0)]


def test_dissimilarity_index_is_zero_when_even_and_one_when_segregated(spark):
    even_rows = [
        row(1, "even", spanish=10, foreign=1),
        row(2, "even", spanish=20, foreign=2),
    ]
    segregated_rows = [row(1, "apart", spanish=5), row(2, "apart", foreign=7)]
    census_df = census(
        spark, *even_rows, *segregated_rows, row(3, "one group", spanish=4)
    )
    assert collect_sorted(segregation_index(census_df)) == [
        ("apart", 2, 1.0),
        ("even", 2, 0.0),
        ("one group", 1, None),
    ]


def test_projection_ages_cohorts_and_adds_newborns(spark):
    before_df = census(spark, row(age=19, spanish=50), row(age=20, spanish=40))
    after_df = census(
        spark, row(age=0, spanish=12), row(age=20, spanish=100), row(age=21, spanish=20)
    )
    projected_df = population_projection(before_df, after_df, years=2)
    assert projected_df.count() == 2 * 101
    assert collect_sorted(projected_df.filter("people > 0")) == [
        ("D", 1, 0, 5.0),
        ("D", 1, 21, 50.0),
    ]


def test_single_row_typo_does_not_mark_section_as_reassigned(spark):
    before_df = census(spark, row(1), row(2), row(3))
    after_df = census(
        spark,
        row(1),
        row(1),
        row(1, name="A typo"),
        row(2, name="New", spanish=9),
        row(4, name="New"),
    )
    assert reassigned_sections(before_df, after_df).collect() == [
        ("D", "N", "D", "New", 1, 9)
    ]
