"""Evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallyworks.plans.learning.age_clusters import (
    learn_section_age_clusters,
    section_age_clusters,
)
from tallyworks.plans.learning.robots import learn_robot_hosts, robot_scores
from tallyworks.plans.learning.traffic_forecast import (
    forecast_last_week,
    learn_hourly_traffic,
)
from tallyworks.plans.weblog.parsing import accepted_requests, timed_requests
from tallyworks.sources.tables import ACCESS_LOG, CENSUS, HOST_LABELS
from tests.builders import timestamp_at, line, log, table
from tests.comparing import assert_same_rows, duckdb_rows

HOUR, DAY = 3600, 86400


def test_robot_scores_meet_auc_threshold_on_held_out_hosts(spark, large_dir):
    holdout_sql = """
        SELECT host, bool_and(is_robot) FROM host_labels WHERE is_robot IS NOT NULL GROUP BY host
        HAVING min(labelled_at) >= '2024-04-21' AND bool_and(is_robot) = bool_or(is_robot)
    """
    scores = {
        row.host: row.robot_score
        for row in learn_robot_hosts(spark, large_dir).collect()
    }
    predictions = [
        (scores[host], is_robot)
        for host, is_robot in duckdb_rows(holdout_sql, large_dir)
        if host in scores
    ]
    robots, humans = (
        np.array([score for score, label in predictions if label is target])
        for target in (True, False)
    )
    assert min(len(robots), len(humans)) >= 100
    assert (robots[:, None] > humans).mean() >= 0.85
    assert all(0 <= score <= 1 for score in scores.values())


def test_robot_scores_ignore_post_cutoff_null_and_unmatched_labels(spark):
    requests_df = accepted_requests(
        log(
            spark,
            [
                line(host="bot", resource="/robots.txt"),
                line(host="ann", resource="/a.gif"),
                line(host="new"),
            ],
        )
    )
    training_labels = [("bot", True, timestamp_at(0)), ("ann", False, timestamp_at(0))]
    ignored_labels = [
        ("bot", False, timestamp_at(42 * DAY)),
        ("new", None, timestamp_at(0)),
        ("absent", False, timestamp_at(0)),
    ]

    def compute_scores(labels):
        return robot_scores(
            requests_df, table(spark, labels, HOST_LABELS.schema)
        ).collect()

    assert_same_rows(
        compute_scores(training_labels + ignored_labels),
        compute_scores(training_labels),
    )
    assert {
        row.robot_score for row in compute_scores(training_labels[:1] + ignored_labels)
    } == {0.5}


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    forecast_pdf = learn_hourly_traffic(spark, large_dir).toPandas()
    cutoff = forecast_pdf.hour_start.min()
    timestamps = (
        timed_requests(ACCESS_LOG.load(spark, large_dir))
        .select("timestamp")
        .toArrow()
        .to_pandas()
        .timestamp
    )
    hourly_mean = (timestamps < cutoff).sum() / (
        (cutoff - timestamps.min().normalize()).days * 24
    )
    assert (len(forecast_pdf), forecast_pdf.actual.sum()) == (
        168,
        (timestamps >= cutoff).sum(),
    )
    assert (forecast_pdf.actual - forecast_pdf.forecast).abs().mean() <= 0.3 * (
        forecast_pdf.actual - hourly_mean
    ).abs().mean()


def test_forecast_ignores_single_spike_and_holdout_week(spark):
    baseline = [day * DAY + 9 * HOUR for day in range(21) for _ in range(day % 7)]
    spike = [16 * DAY + 9 * HOUR] * 500
    holdout = [27 * DAY + 20 * HOUR] * 99
    requests_df = table(
        spark,
        [(timestamp_at(second),) for second in baseline + spike + holdout],
        "timestamp timestamp_ntz",
    )
    forecast_df = forecast_last_week(requests_df)
    expected = [
        (timestamp_at((21 + day) * DAY + 9 * HOUR), 0, float(day))
        for day in range(1, 7)
    ]
    assert_same_rows(
        forecast_df.where("forecast + actual > 0").collect(),
        [*expected, (timestamp_at(holdout[0]), 99, 0.0)],
    )


def test_forecast_is_zero_without_history(spark):
    forecast_rows = forecast_last_week(
        table(spark, [(timestamp_at(2 * HOUR),)], "timestamp timestamp_ntz")
    ).collect()
    assert sorted(row.hour_start for row in forecast_rows) == [
        timestamp_at(hour * HOUR) for hour in range(-144, 24)
    ]
    assert {row.forecast for row in forecast_rows} == {0.0}


def test_clusters_explain_most_of_the_variance(spark, large_dir):
    census_pdf = (
        CENSUS.load(spark, large_dir)
        .toArrow()
        .to_pandas()
        .query("0 <= cod_edad_int <= 120")
    )
    residents = census_pdf.iloc[:, 5:].clip(lower=0).sum(axis=1)
    by_decade = (
        residents.groupby(
            [census_pdf.cod_seccion, (census_pdf.cod_edad_int // 10).clip(upper=9)]
        )
        .sum()
        .unstack()
        .fillna(0)
    )
    profiles = by_decade.div(by_decade.sum(axis=1), axis=0).dropna()

    clusters_pdf = (
        learn_section_age_clusters(spark, large_dir)
        .toPandas()
        .set_index("cod_seccion")
        .sort_index()
    )
    distances = np.linalg.norm(
        profiles - profiles.groupby(clusters_pdf.cluster).transform("mean"), axis=1
    )
    assert list(clusters_pdf.index) == list(profiles.index)
    assert set(clusters_pdf.cluster) == set(range(5))
    assert list(clusters_pdf.distance) == pytest.approx(distances)
    assert (distances**2).sum() <= 0.3 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("ages", [(5, 5, 5), (5, 7, 95)])
def test_identical_profiles_share_a_cluster_when_k_exceeds_distinct_profiles(
    spark, ages
):
    rows = [
        (section, "D", 1, "N", age, section + 1, 0, 0, 0)
        for section, age in enumerate(ages)
    ]
    clusters_df = section_age_clusters(table(spark, rows, CENSUS.schema))
    num_profiles = len({age // 10 for age in ages})
    assert clusters_df.agg(
        count("*"), count_distinct("cluster"), F.max("distance")
    ).first() == (3, num_profiles, 0.0)
