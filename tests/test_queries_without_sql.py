"""Tests for approximate aggregates, linear regression and tree models on the synthetic league and its edge cases.

Approximate aggregates and linear regression are compared with exact results from pandas and NumPy.
Tree models are trained at full size and evaluated on held-out seasons.
"""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql
from yardline.models.trainer import BASELINE, BOOSTING, CANDIDATES, FOREST, RIDGE
from yardline.plans.features import FEATURES
from yardline.queries import (
    landing,
    landing_sql,
    modelling,
    modelling_sql,
    panels_sql,
    weekly,
)
from yardline.session import run_concurrently

KEY_COLUMNS = ["player_id", "season"]

TREE_QUERIES = (
    modelling.forest_predictions,
    modelling.boosted_predictions,
    modelling.boosting_learning_curve,
    modelling.feature_importance,
    modelling.new_feature_ranks,
    modelling.model_leaderboard,
    modelling.train_and_rank,
    modelling.raw_to_rankings,
    modelling.compare_iterations,
    modelling.iteration_summary,
    modelling.modelling_report,
    modelling.base_model_ranking,
    modelling.compare_feature_importance,
)


@pytest.fixture(scope="module")
def sql(league):
    return lambda statement: run_sql(statement, league).to_pandas()


@pytest.fixture(scope="module")
def results(spark, league):
    """Return the result of each tree model query, keyed by query function."""
    dfs = run_concurrently(
        spark, {query: partial(query, spark, league) for query in TREE_QUERIES}
    )
    return {query: df.toPandas() for query, df in dfs.items()}


def assert_near_quantile(estimate, values, quantile):
    assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def validation_mae(predictions):
    validation = predictions[predictions.split == "validation"]
    return (
        (validation.predicted_dynasty_value - validation.actual_dynasty_value)
        .abs()
        .mean()
    )


def test_approximate_player_counts(spark, league, sql):
    actual = (
        landing.approx_player_counts(spark, league)
        .toPandas()
        .set_index(["source", "period"])
    )
    groups = {}
    id_columns = {
        "weekly_stats": "player_id",
        "snap_reports": "pfr_player_id",
        "injury_reports": "gsis_id",
    }
    for source, column in id_columns.items():
        source_df = sql(f"FROM {source}")
        periods = [("all", source_df[column]), *source_df.groupby("season")[column]]
        groups |= {(source, str(period)): ids for period, ids in periods}
    assert set(actual.index) == set(groups)
    for group, ids in groups.items():
        assert actual.row_count[group] == len(ids)
        assert actual.approx_players[group] == pytest.approx(ids.nunique(), rel=0.03)


def test_approximate_weekly_quartiles(spark, league, sql):
    actual = (
        weekly.approx_weekly_quartiles(spark, league)
        .toPandas()
        .set_index(["position", "season"])
    )
    positions = (
        sql(landing_sql.ROSTERS)
        .sort_values("row_id")
        .groupby("player_id")
        .position.first()
    )
    stats = sql(landing_sql.WEEKLY_STATS).dropna(subset="fantasy_points_ppr")
    groups = dict(
        list(
            stats.groupby(
                [stats.player_id.map(positions).fillna("unknown"), "season"]
            ).fantasy_points_ppr
        )
    )
    assert set(actual.index) == set(groups)
    for group, points in groups.items():
        assert actual.value_count[group] == len(points)
        for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert_near_quantile(actual[name][group], points, quantile)


def test_approximate_feature_medians(spark, league, sql):
    train = sql(modelling_sql.TIME_SPLIT).query("split == 'train'")
    actual = modelling.approx_feature_medians(spark, league).collect()
    assert {row.feature for row in actual} == set(FEATURES) - {"combine_bench"}
    for feature, non_null_count, median in actual:
        assert non_null_count == train[feature].count()
        assert_near_quantile(median, train[feature].dropna(), 0.5)


def test_least_squares_predictions_match_numpy(spark, league, sql):
    scaled = (
        sql(modelling_sql.SCALED_FEATURES)
        .dropna(axis="columns")
        .sort_values(KEY_COLUMNS)
    )
    x = scaled.iloc[:, 4:].to_numpy()
    y = scaled.dynasty_value.to_numpy()
    is_train = scaled.split == "train"
    weights = np.linalg.lstsq(
        x[is_train], y[is_train] - y[is_train].mean(), rcond=1e-10
    )[0]
    actual = (
        modelling.linear_predictions(spark, league).toPandas().sort_values(KEY_COLUMNS)
    )
    assert list(actual.predicted_dynasty_value) == pytest.approx(
        x[~is_train] @ weights + y[is_train].mean(), abs=1e-7
    )


@pytest.mark.parametrize(
    "query", [modelling.forest_predictions, modelling.boosted_predictions]
)
def test_tree_models_outperform_mean_baseline_on_validation_set(results, sql, query):
    split = sql(modelling_sql.TIME_SPLIT).sort_values(KEY_COLUMNS)
    preds = results[query].sort_values(KEY_COLUMNS)
    labels = split.groupby("split").dynasty_value
    assert list(preds.actual_dynasty_value) == pytest.approx(
        list(split[split.split != "train"].dynasty_value)
    )
    assert (
        validation_mae(preds)
        < 0.5 * (labels.get_group("validation") - labels.mean()["train"]).abs().mean()
    )


def test_learning_curve_decreases_and_last_round_matches_full_model(results):
    curve = results[modelling.boosting_learning_curve].set_index("boosting_round")
    assert list(curve.index) == list(range(1, 201))
    assert curve.train_rmse.is_monotonic_decreasing
    assert list(curve.index[curve.is_best]) == [curve.validation_mae.idxmin()]
    assert curve.validation_mae[200] == pytest.approx(
        validation_mae(results[modelling.boosted_predictions])
    )


def test_feature_importance_ranks_synthetic_signal_first(results):
    ranked = results[modelling.feature_importance].sort_values("importance_rank")
    assert list(ranked.importance_rank) == list(range(1, 44))
    assert ranked.feature.iloc[0] == "fantasy_points_ppr"
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    new_ranks = results[modelling.new_feature_ranks].sort_values("new_rank")
    assert list(new_ranks.new_rank) == list(range(1, 19))
    assert list(new_ranks.importance_rank) == list(
        ranked[ranked.feature.isin(modelling.V2_FEATURES)].importance_rank
    )


def test_leaderboard_matches_individual_model_queries(results, sql):
    board = results[modelling.model_leaderboard].set_index("model")
    assert tuple(board.sort_values("candidate_order").index) == CANDIDATES
    expected = {
        BASELINE: sql(modelling_sql.BASELINE_METRICS)
        .set_index("split")
        .mae["validation"],
        RIDGE: validation_mae(sql(modelling_sql.RIDGE_PREDICTIONS)),
        FOREST: validation_mae(results[modelling.forest_predictions]),
        BOOSTING: validation_mae(results[modelling.boosted_predictions]),
    }
    assert dict(board.mae[list(expected)]) == pytest.approx(expected)
    assert list(board.sort_values("mae").mae_rank) == [1, 2, 3, 4, 5]
    assert (
        list(board.index[board.is_best])
        == list(board.test_mae.dropna().index)
        == [board.mae.idxmin()]
    )


def test_both_ranking_jobs_use_best_leaderboard_model(results):
    (best,) = results[modelling.model_leaderboard].query("is_best").itertuples()
    ranking = results[modelling.train_and_rank].sort_values(
        "predicted_rank", ignore_index=True
    )
    assert set(ranking.best_model) == {best.model}
    assert list(ranking.predicted_rank) == list(range(1, len(ranking) + 1))
    assert ranking.predicted_dynasty_value.is_monotonic_decreasing
    assert ranking.error.abs().mean() == pytest.approx(best.test_mae)
    top = results[modelling.raw_to_rankings].sort_values(
        "predicted_rank", ignore_index=True
    )
    pd.testing.assert_frame_equal(top, ranking.head(30))


def test_iteration_comparison_is_consistent_with_summary(results, sql):
    comparison = results[modelling.compare_iterations].set_index("model")
    assert dict(comparison.mae_v2) == pytest.approx(
        dict(results[modelling.model_leaderboard].set_index("model").mae)
    )
    assert comparison.mae_delta[BASELINE] == comparison.r2_delta[BASELINE] == 0
    assert list(comparison.sort_values("mae_v1").v1_rank) == [1, 2, 3, 4, 5]

    v1, v2 = results[modelling.iteration_summary].sort_values("run").itertuples()
    runs = [
        (v1, panels_sql.BASE_MODEL_TABLE, comparison.mae_v1),
        (v2, panels_sql.MODEL_TABLE, comparison.mae_v2),
    ]
    for run, statement, mae in runs:
        table = sql(statement)
        assert (run.row_count, run.rookie_count) == (len(table), table.is_rookie.sum())
        assert (run.best_model, run.best_mae) == (
            mae.idxmin(),
            pytest.approx(mae.min()),
        )
    assert (v1.feature_count, len(v1.top_features), v1.verdict) == (24, 10, None)
    ranked = results[modelling.feature_importance].sort_values("importance_rank")
    assert list(v2.top_features) == list(ranked.feature[:20])
    assert (v2.feature_count, v2.mae_delta) == (
        44,
        pytest.approx(v2.best_mae - v1.best_mae),
    )
    assert v2.verdict == ("IMPROVED" if v2.mae_delta < 0 else "DEGRADED")


def test_modelling_report_matches_best_model_ranking(results):
    report = results[modelling.modelling_report].sort_values(
        "predicted_rank", ignore_index=True
    )
    ranking = results[modelling.train_and_rank].sort_values(
        "predicted_rank", ignore_index=True
    )
    pd.testing.assert_frame_equal(report.iloc[:, :10], ranking)
    abs_errors = ranking.error.abs()
    actual = ranking.actual_dynasty_value
    cohort_mse = (abs_errors**2).groupby(ranking.is_rookie).transform("mean")
    expected = {
        "position_rank": (ranking.groupby("position").cumcount() + 1).where(
            lambda rank: rank <= 10
        ),
        "rookie_rank": ranking.is_rookie.cumsum().where(
            lambda rank: (rank <= 15) & (ranking.is_rookie == 1)
        ),
        "error_rank": abs_errors.rank(method="first", ascending=False).where(
            lambda rank: rank <= 15
        ),
        "position_correlation": ranking.position.map(
            actual.groupby(ranking.position).corr(actual + ranking.error)
        ),
        "cohort_mae": abs_errors.groupby(ranking.is_rookie).transform("mean"),
        "cohort_rmse": cohort_mse**0.5,
        "cohort_r2": 1
        - cohort_mse / actual.groupby(ranking.is_rookie).transform("var", ddof=0),
        "overall_mae": abs_errors.mean(),
    }
    pd.testing.assert_frame_equal(report.iloc[:, 10:], pd.DataFrame(expected))


def test_base_ranking_uses_best_v1_model(results, sql):
    ranking = results[modelling.base_model_ranking].sort_values("predicted_rank")
    mae_v1 = results[modelling.compare_iterations].set_index("model").mae_v1
    assert set(ranking.best_model) == {mae_v1.idxmin()}
    assert list(ranking.best_mae.unique()) == pytest.approx([mae_v1.min()])
    assert ranking.predicted_dynasty_value.is_monotonic_decreasing
    test_df = (
        sql(panels_sql.BASE_MODEL_TABLE).query("season == 2023").set_index("player_id")
    )
    assert dict(ranking.set_index("player_id").is_rookie) == dict(test_df.is_rookie)


def test_compares_feature_importance_across_iterations(results):
    comparison = results[modelling.compare_feature_importance].set_index("feature")
    assert dict(comparison.rank_v2) == dict(
        results[modelling.feature_importance].set_index("feature").importance_rank
    )
    shared = comparison.dropna().sort_values("rank_v1")
    assert (
        list(shared.rank_v1) == list(range(1, 25))
        and comparison.importance_delta.count() == 24
    )
    assert (
        shared.importance_v1.is_monotonic_decreasing
        and shared.importance_v1.sum() == pytest.approx(1)
    )
    assert list(shared.importance_delta) == pytest.approx(
        list(shared.importance_v2 - shared.importance_v1)
    )
