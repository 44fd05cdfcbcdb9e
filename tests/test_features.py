"""Tests for features and labels on a small panel with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from yardline.plans import features

HISTORY_COLUMNS = "player_id season is_rookie ppr_pts_prev1 ppr_pts_prev2 games_missed_prev1 career_games_missed_rate".split()


@pytest.fixture
def panel(frame):
    rows = [
        ("a", 2020, 100.0, 2, 22.0),
        ("a", 2021, 200.0, None, 23.0),
        ("a", 2022, 150.0, 4, 24.0),
        ("a", 2023, 50.0, 0, 25.0),
        ("a", 2024, 80.0, 0, 26.0),
        ("b", 2019, 120.0, 1, 29.0),
        ("b", 2021, 60.0, 3, 31.0),
    ]
    schema = "player_id STRING, season INT, fantasy_points_ppr DOUBLE, games_missed BIGINT, age_at_season DOUBLE"
    return (
        frame(schema, *rows)
        .selectExpr("*", "16 AS games", "'WR' AS position")
        .repartition(3)
    )


def test_history_lags_by_row_within_each_player(panel):
    assert collect_sorted_rows(features.with_history(panel), *HISTORY_COLUMNS) == [
        ("a", 2020, 1, 0, 0, 0, 0),
        ("a", 2021, 0, 100, 0, 2, 2),
        ("a", 2022, 0, 200, 100, 0, 2),
        ("a", 2023, 0, 150, 200, 4, 3),
        ("a", 2024, 0, 50, 150, 0, 2),
        ("b", 2019, 1, 0, 0, 0, 0),
        ("b", 2021, 0, 120, 0, 1, 1),
    ]


def test_features_do_not_leak_future_seasons(panel):
    assert collect_sorted_rows(
        features.with_features(panel.filter("season <= 2021"))
    ) == collect_sorted_rows(features.with_features(panel).filter("season <= 2021"))


def test_rookie_flag_uses_draft_season_when_column_is_present(panel):
    draft_panel = panel.withColumn(
        "draft_season", F.expr("IF(player_id = 'a', 2021, NULL)")
    )
    assert collect_sorted_rows(
        features.with_history(draft_panel).filter("is_rookie = 1"),
        "player_id",
        "season",
    ) == [("a", 2021)]


def test_label_weights_next_two_seasons_and_applies_age_discount(panel):
    labels = {
        (row.player_id, row.season): row.dynasty_value
        for row in features.model_table(panel).collect()
    }
    expected = {
        ("a", 2020): 170,
        ("a", 2021): 90 / 1.04,
        ("a", 2022): 68 / 1.08,
        ("b", 2019): 60 / 1.28,
    }
    assert labels == pytest.approx(expected)


def test_label_is_null_for_last_two_seasons_and_final_career_season(panel):
    unlabelled = features.with_labels(panel).filter("NOT has_next_season")
    expected = [("a", 2023, None), ("a", 2024, None), ("b", 2021, None)]
    assert (
        collect_sorted_rows(unlabelled, "player_id", "season", "dynasty_value")
        == expected
    )


def test_label_excludes_short_seasons_and_skips_discount_without_age_column(panel):
    short_season_panel = panel.withColumn(
        "games", F.expr("IF(season = 2022, 3, games)")
    ).drop("age_at_season")
    labelled = features.with_labels(short_season_panel).filter(
        "player_id = 'a' AND season <= 2022"
    )
    assert collect_sorted_rows(labelled, "season", "dynasty_value") == [
        (2020, 200),
        (2021, None),
        (2022, 68),
    ]


def test_falls_back_to_next_season_points_when_label_column_is_missing(panel):
    labelled = features.select_labelled_rows(
        features.with_labels(panel).drop("dynasty_value")
    )
    assert collect_sorted_rows(labelled, "ppr_pts_next") == [
        (50,),
        (60,),
        (150,),
        (200,),
    ]


def test_latest_season_rows_retain_history_features(panel):
    assert collect_sorted_rows(
        features.select_latest_season_rows(panel), *HISTORY_COLUMNS
    ) == [("a", 2024, 0, 50, 150, 0, 2)]


def test_rates_treat_null_touchdowns_as_zero_and_are_null_for_zero_games(frame):
    schema = "position STRING, games INT, receiving_tds DOUBLE, rushing_tds DOUBLE, targets DOUBLE"
    seasons = frame(
        schema,
        ("RB", 8, None, 4.0, 20.0),
        ("WR", 0, 1.0, 1.0, 1.0),
        (None, 2, 1.0, 2.0, None),
    )
    usage_df = features.with_usage(seasons)
    assert collect_sorted_rows(
        usage_df, "games", "td_rate", "targets_per_game", "pos_rb"
    ) == [
        (0, None, None, 0),
        (2, 1.5, None, 0),
        (8, 0.5, 2.5, 1),
    ]


def test_multi_year_targets_use_calendar_year_windows(panel):
    assert collect_sorted_rows(features.build_multi_year_targets(panel)) == [
        ("a", 2020, 350, 400),
        ("a", 2021, 200, 280),
        ("a", 2022, 130, None),
        ("a", 2023, None, None),
        ("a", 2024, None, None),
        ("b", 2019, 60, 60),
        ("b", 2021, 0, 0),
    ]
