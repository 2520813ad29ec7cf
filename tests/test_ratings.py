"""Test the distributed solvers against single-machine reference solutions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from gridlake.learning.ratings import (
    driver_pace_factors,
    driver_rating_by_month,
    driver_strength,
)
from gridlake.learning.track_types import race_speed_clusters
from tests.compare import query_with_definitions, values
from tests.samples import make_driver_record, make_position, session, write_feeds


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_maximum_likelihood(spark, tables):
    head_to_heads_pdf = query_with_definitions(
        "SELECT * FROM teammate_duels WHERE final_position < opponent_position", tables
    )
    drivers, (winners, losers) = np.unique(
        [head_to_heads_pdf.driver_number, head_to_heads_pdf.opponent],
        return_inverse=True,
    )
    win_matrix = np.zeros((len(drivers), len(drivers)))
    np.add.at(win_matrix, (winners, losers), 1)
    matchup_counts = win_matrix + win_matrix.T
    wins = win_matrix.sum(1)
    strength = np.ones(len(drivers))
    for _ in range(40):
        win_prob = strength[:, None] / np.add.outer(strength, strength)
        gradient = (
            wins
            + 2
            - 4 * strength / (strength + 1)
            - (matchup_counts * win_prob).sum(1)
        )
        pair_weights = matchup_counts * win_prob * win_prob.T
        hessian = (
            np.diag(pair_weights.sum(1) + 4 * strength / (strength + 1) ** 2)
            - pair_weights
        )
        strength *= np.exp(np.linalg.solve(hessian, gradient))
    assert abs(gradient).max() < 1e-9
    actual = values(driver_strength(spark, tables))
    assert [row[:3] for row in actual] == list(
        zip(drivers, matchup_counts.sum(1), wins)
    )
    assert [row[3] for row in actual] == pytest.approx(strength, rel=0.01)
    return strength


def test_strengths_maximise_the_likelihood(spark, tables):
    assert_maximum_likelihood(spark, tables)


def test_strengths_for_chain_of_one_sided_head_to_heads(spark, tmp_path):
    cars = [
        (key, key % 5 + offset, offset + 1) for key in range(400) for offset in (0, 1)
    ]
    tables = write_feeds(
        tmp_path,
        sessions=[session(key) for key in range(400)],
        drivers=[
            make_driver_record(key, number, team_name="Aurum")
            for key, number, _ in cars
        ],
        positions=[make_position(*car) for car in cars],
    )
    assert_maximum_likelihood(spark, tables)


def test_extreme_strengths_stay_within_tolerance(spark, tmp_path):
    cars = [
        (key, key % 4 + offset, offset + 1) for key in range(8000) for offset in (0, 1)
    ]
    tables = write_feeds(
        tmp_path,
        sessions=[session(key) for key in range(8000)],
        drivers=[
            make_driver_record(key, number, team_name="Aurum")
            for key, number, _ in cars
        ],
        positions=[make_position(*car) for car in cars],
    )
    assert max(assert_maximum_likelihood(spark, tables)) > 100_000


def test_strengths_for_large_placeholder_team(spark, tmp_path):
    tables = write_feeds(
        tmp_path,
        sessions=[session(1)],
        drivers=[
            make_driver_record(1, number, team_name="TBA") for number in range(200)
        ],
        positions=[make_position(1, number, number + 1) for number in range(200)],
    )
    assert_maximum_likelihood(spark, tables)


def test_pace_factors_match_ridge_regression_solution(spark, tables):
    pace_pdf = query_with_definitions(
        "SELECT session_key, driver_number, ln(median(lap_duration)) AS pace FROM race_laps"
        " GROUP BY ALL HAVING count(*) >= 5",
        tables,
    )
    driver_dummies, race_dummies = (
        pd.get_dummies(pace_pdf[key]) for key in ("driver_number", "session_key")
    )
    design_matrix = np.hstack([driver_dummies, race_dummies]).astype(float)
    ridge_penalty = np.diag(np.arange(design_matrix.shape[1]) < driver_dummies.shape[1])
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + ridge_penalty, design_matrix.T @ pace_pdf.pace
    )
    actual = values(driver_pace_factors(spark, tables))
    assert [row[:2] for row in actual] == list(driver_dummies.sum().items())
    assert [row[2] for row in actual] == pytest.approx(
        np.exp(coefficients[: len(actual)]), rel=2e-4
    )


def test_monthly_ratings_match_reference_elo_calculation(spark, tables):
    head_to_heads_pdf = query_with_definitions(
        "SELECT *, date_trunc('month', date_start) AS month FROM teammate_duels", tables
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, month_pdf in head_to_heads_pdf.groupby("month"):
        driver_totals = defaultdict(lambda: np.zeros(3))
        for matchup in month_pdf.itertuples():
            win_prob = 1 / (
                1
                + 10
                ** ((ratings[matchup.opponent] - ratings[matchup.driver_number]) / 400)
            )
            score = (
                np.sign(matchup.opponent_position - matchup.final_position) + 1
            ) / 2
            driver_totals[matchup.driver_number] += 1, score, win_prob
        for number, (count, score, expected_score) in driver_totals.items():
            previous_rating = ratings[number]
            ratings[number] += 16 * (score - expected_score)
            expected.append(
                (number, month.date(), count, score, previous_rating, ratings[number])
            )
    actual = values(driver_rating_by_month(spark, tables))
    for actual_row, expected_row in zip(actual, sorted(expected), strict=True):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-12
        )


def test_clusters_converge_with_inertia_no_worse_than_top_speed_quartiles(
    spark, tables
):
    races_pdf = (
        race_speed_clusters(spark, tables)
        .toArrow()
        .to_pandas()
        .sort_values("session_key")
    )
    avg_speeds_sql = ", ".join(
        f"avg({trap}_speed) FILTER ({trap}_speed > 0)" for trap in ("i1", "i2", "st")
    )
    expected_pdf = query_with_definitions(
        f"SELECT session_key, {avg_speeds_sql} FROM race_laps GROUP BY ALL", tables
    ).dropna()
    assert races_pdf.iloc[:, :4].values == pytest.approx(
        expected_pdf.sort_values("session_key").values
    )
    assert list(races_pdf.cluster.unique()) == [0, 1, 2, 3]

    races_pdf = races_pdf.sort_values(["avg_st_speed", "session_key"])
    features_pdf = races_pdf.filter(like="avg_")
    centroids = features_pdf.groupby(races_pdf.cluster).mean().values
    squared_distances = ((features_pdf.values[:, None] - centroids) ** 2).sum(2)
    assigned_distances = squared_distances[np.arange(len(races_pdf)), races_pdf.cluster]
    assert np.mean(assigned_distances <= squared_distances.min(1) + 1e-9) >= 0.98
    quartiles = np.array_split(features_pdf.values, 4)
    assert (
        assigned_distances.sum()
        <= sum(((quartile - quartile.mean(0)) ** 2).sum() for quartile in quartiles)
        + 1e-9
    )


@pytest.mark.parametrize(
    "model",
    [driver_strength, driver_pace_factors, driver_rating_by_month, race_speed_clusters],
)
def test_models_handle_empty_input(spark, empty_tables, model):
    assert model(spark, empty_tables).isEmpty()
