"""Test data splitting, feature scaling and model fitting on synthetic data with a known signal."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from yardline.models import experiments, linear
from yardline.models.scaling import compute_feature_statistics, fit_scaling, scaler
from yardline.models.selection import compare_leaderboards, evaluate, select_best_model
from yardline.models.split import (
    LATEST_SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    SplitSeasons,
    split_by_season,
)
from yardline.models.trainer import BASELINE, LINEAR, RIDGE, Trainer
from yardline.plans.features import LABEL, LEAKAGE_COLUMNS
from yardline.plans.rankings import PREDICTED, compute_cohort_metrics

FAST_MODELS = (BASELINE, LINEAR, RIDGE)


@pytest.fixture(scope="module")
def table(frame):
    """Build a table whose label tracks fantasy_points_ppr; racr is noise, is_rookie is constant and wopr is null."""
    rng = np.random.default_rng(1)
    rows = [
        (
            f"p{player}",
            season,
            2 * points + rng.normal(0, 5),
            points,
            prev_points,
            rng.normal(),
            0,
            None,
        )
        for player in range(60)
        for season in range(2018, 2025)
        for points, prev_points in [(rng.uniform(0, 100), None if player % 7 else 9.0)]
    ]
    numeric_fields = """dynasty_value DOUBLE, fantasy_points_ppr DOUBLE, ppr_pts_prev1 DOUBLE,
        racr DOUBLE, is_rookie INT, wopr DOUBLE"""
    return frame(f"player_id STRING, season INT, {numeric_fields}", *rows)


@pytest.fixture(scope="module")
def trainer(table):
    return Trainer(split_by_season(table))


def collect_predictions(model, trainer):
    return [
        row[1]
        for row in collect_sorted_rows(
            model.transform(trainer.split.part(TEST)), "player_id", PREDICTED
        )
    ]


def test_splits_by_season_and_uses_available_features(trainer):
    assert trainer.split.sizes == {TRAIN: 240, VALIDATION: 60, TEST: 60}
    assert trainer.split.features == (
        "is_rookie",
        "ppr_pts_prev1",
        "fantasy_points_ppr",
        "wopr",
        "racr",
    )
    assert trainer.features == [
        "is_rookie",
        "ppr_pts_prev1",
        "fantasy_points_ppr",
        "racr",
    ]


def test_latest_split_is_derived_from_most_recent_season(table):
    assert split_by_season(table, seasons=LATEST_SPLIT).sizes == {
        TRAIN: 300,
        VALIDATION: 60,
        TEST: 60,
    }
    assert SplitSeasons.latest(table.where("season <= 2021")) == SplitSeasons(
        2019, 2020, 2021
    )
    with pytest.raises(ValueError, match="has no rows"):
        SplitSeasons.latest(table.limit(0))


@pytest.mark.parametrize("leak", LEAKAGE_COLUMNS)
def test_leakage_columns_are_rejected_as_features(table, leak):
    with pytest.raises(ValueError, match=f"cannot be features: {leak}"):
        split_by_season(table, ["racr", leak])


def test_empty_or_out_of_order_split_raises(table):
    with pytest.raises(ValueError, match="no validation and no test rows"):
        split_by_season(table.where("season < 2022"))
    with pytest.raises(ValueError, match="must follow one another"):
        SplitSeasons(2022, 2022, 2023)


def test_feature_statistics_reflect_median_imputation(frame):
    train_df = frame(
        "x INT, flat DOUBLE, empty DOUBLE",
        *((x, x and 0.1, None) for x in (1, 2, 3, 10, None)),
    )
    constant_stats, x = collect_sorted_rows(
        compute_feature_statistics(train_df, train_df.columns)
    )
    imputed = np.array([1, 2, 3, 10, 2.5])
    assert x == pytest.approx(("x", 4, 2.5, imputed.mean(), imputed.std()))
    assert constant_stats == ("flat", 4, 0.1, 0.1, 1.0)
    scaled_pdf = (
        scaler(fit_scaling(train_df, train_df.columns)).transform(train_df).toPandas()
    )
    assert list(scaled_pdf.scaled_x) == pytest.approx(
        (imputed - imputed.mean()) / imputed.std()
    )
    assert set(scaled_pdf.scaled_flat) == {0.0} and "scaled_empty" not in scaled_pdf


def test_infinite_value_raises_with_feature_name(frame):
    with pytest.raises(ValueError, match="Feature racr has infinite"):
        fit_scaling(frame("racr DOUBLE", 1.0, 2.0, float("inf")), ["racr"])


@pytest.mark.parametrize("penalty", [0.0, 1.0, 50.0])
@pytest.mark.parametrize("row_count", [3, 200])
def test_linear_fit_matches_numpy_with_collinear_columns(
    frame, penalty, row_count, monkeypatch
):
    monkeypatch.setattr(linear, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    a, b = rng.normal(1, 1, (2, row_count))
    x = np.column_stack([a, b, a + b, np.zeros(row_count)])
    y = 3 * a + rng.normal(5, 1, row_count)
    schema = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, y DOUBLE"
    df = frame(schema, *map(tuple, np.column_stack([x, y]))).repartition(3)
    fit = linear.build_linear_problem(df, list("abcd"), "y").fit(penalty)
    augmented_x = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(4)])
    weights = np.linalg.lstsq(augmented_x, np.append(y - y.mean(), np.zeros(4)))[0]
    assert list(fit.weights.values()) == pytest.approx(weights, abs=1e-9)
    assert fit.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ weights)


def test_linear_fit_does_not_require_package_on_executors(frame, monkeypatch):
    train_df = frame("x DOUBLE, y DOUBLE", (1.0, 2.0), (2.0, 5.0))
    captured_udfs = []
    monkeypatch.setattr(
        type(train_df),
        "mapInArrow",
        lambda df, func, schema: captured_udfs.append(func) or df,
    )
    linear.build_linear_problem(train_df, ["x"], "y")
    unpickle_script = "import pickle, sys; sys.modules['yardline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(captured_udfs[0]),
        check=True,
    )


def test_baseline_predicts_previous_season_or_falls_back_to_mean_training_label(
    table, trainer
):
    assert set(collect_predictions(trainer.baseline(), trainer)) == {0.0, 9.0}
    no_lag_trainer = Trainer(split_by_season(table.drop("ppr_pts_prev1")))
    mean_label = table.where("season <= 2021").toPandas()[LABEL].mean()
    assert collect_predictions(
        no_lag_trainer.baseline(), no_lag_trainer
    ) == pytest.approx([mean_label] * 60)


def test_model_selection_and_predictions_are_independent_of_test_labels(table, trainer):
    relabeled_df = table.withColumn(
        LABEL, F.expr(f"IF(season = 2023, coalesce(ppr_pts_prev1, 0), {LABEL})")
    )
    original = select_best_model(trainer, FAST_MODELS)
    relabeled = select_best_model(Trainer(split_by_season(relabeled_df)), FAST_MODELS)
    assert original.winner == relabeled.winner != BASELINE
    expected = collect_predictions(original.models[original.winner], trainer)
    assert collect_predictions(
        relabeled.models[relabeled.winner], trainer
    ) == pytest.approx(expected)
    test_metrics_df = original.leaderboard.where("test_mae IS NOT NULL")
    assert collect_sorted_rows(test_metrics_df, "model", "mae_rank", "is_best") == [
        (original.winner, 1, True)
    ]
    assert collect_sorted_rows(
        compute_cohort_metrics(original.test_outcomes), "cohort", "row_count"
    ) == [("all", 60), ("veterans", 60)]


def test_ties_break_by_candidate_order_and_only_shared_models_are_compared(table):
    constant_label_trainer = Trainer(
        split_by_season(table.withColumn(LABEL, F.lit(4.0)), ["is_rookie"])
    )
    first = select_best_model(constant_label_trainer, FAST_MODELS)
    second = select_best_model(constant_label_trainer, [RIDGE])
    assert collect_sorted_rows(first.leaderboard, "mae_rank", "model", "mae") == [
        (1, BASELINE, 0),
        (2, LINEAR, 0),
        (3, RIDGE, 0),
    ]
    assert collect_sorted_rows(
        compare_leaderboards(first.leaderboard, second.leaderboard),
        "model",
        "mae_delta",
    ) == [(RIDGE, 0)]


def test_forest_learns_signal_regardless_of_partitioning(table, trainer):
    forest = trainer.forest(numTrees=5)
    importances = {row.feature: row for row in trainer.importances(forest).collect()}
    assert (
        importances["fantasy_points_ppr"].importance > 0.9
        and importances["fantasy_points_ppr"].importance_rank == 1
    )
    assert importances["is_rookie"].importance == 0
    repartitioned_trainer = Trainer(split_by_season(table.repartition(5, "racr")))
    assert collect_predictions(
        repartitioned_trainer.forest(numTrees=5), trainer
    ) == pytest.approx(collect_predictions(forest, trainer))


def test_forest_is_independent_of_parallelism(spark, table, monkeypatch):
    replicated_df = table.selectExpr("*", "explode(sequence(1, 60)) AS copy")
    split = split_by_season(
        replicated_df.withColumn("player_id", F.concat_ws("-", "player_id", "copy"))
    )
    results = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        trainer = Trainer(split)
        results.append(
            collect_predictions(trainer.forest(numTrees=3, maxDepth=3), trainer)
        )
    assert results[0] == pytest.approx(results[1])


def test_each_boosting_round_reduces_residual_by_five_percent(frame):
    """The first decision stump fits the larger of two independent effects, leaving an RMSE of 10."""
    rows = [
        (
            f"p{strong}{weak}",
            season,
            100.0 * strong + 10.0 * weak,
            float(strong),
            float(weak),
        )
        for season in (2021, 2022, 2023)
        for strong in (-1, 1)
        for weak in (-1, 1)
    ]
    schema = (
        "player_id STRING, season INT, dynasty_value DOUBLE, wopr DOUBLE, racr DOUBLE"
    )
    trainer = Trainer(split_by_season(frame(schema, *rows)))
    curve = trainer.learning_curve(trainer.boosting(maxIter=3, maxDepth=1)).collect()
    assert [point.train_rmse for point in curve] == pytest.approx([10, 9.5, 9.025])


def test_learning_curve_matches_models_stopped_at_each_iteration(trainer):
    curve = trainer.learning_curve(trainer.boosting(maxIter=3)).collect()
    models = {
        str(max_iter): trainer.boosting(maxIter=max_iter) for max_iter in (1, 2, 3)
    }
    train_metrics, validation_metrics = (
        evaluate(models, trainer.split.part(subset)).orderBy("model").collect()
        for subset in (TRAIN, VALIDATION)
    )
    assert [point.train_rmse for point in curve] == pytest.approx(
        [row.rmse for row in train_metrics]
    )
    assert [point.validation_mae for point in curve] == pytest.approx(
        [row.mae for row in validation_metrics]
    )


def test_save_and_load_preserve_predictions(trainer, tmp_path):
    for name, model in {
        "ridge": trainer.ridge(),
        "forest": trainer.forest(numTrees=2),
    }.items():
        model.save(str(tmp_path / name))
        assert collect_predictions(
            PipelineModel.load(str(tmp_path / name)), trainer
        ) == collect_predictions(model, trainer)


def test_group_model_matches_model_fitted_on_that_group_alone(table):
    position = F.expr(
        "CASE WHEN player_id LIKE '%1%' THEN 'QB' WHEN season > 2021 THEN 'TE' END"
    )
    df = table.withColumn("position", position)
    df = df.withColumn(
        "racr", F.expr("IF(position = 'QB' AND season <= 2021, NULL, racr)")
    )
    split = split_by_season(df)
    (comparison,) = experiments.compare_group_models(
        split, "position", ["QB", "TE", "WR"]
    ).collect()
    qb_trainer = Trainer(split_by_season(df.where("position = 'QB'")))
    models = {"own": qb_trainer.ridge(), "shared": Trainer(split).ridge()}
    mae = dict(
        collect_sorted_rows(
            evaluate(models, qb_trainer.split.part(VALIDATION)), "model", "mae"
        )
    )
    assert tuple(comparison) == pytest.approx(("QB", 60, 15, mae["own"], mae["shared"]))


def test_grouped_ridge_fits_hundreds_of_groups(frame):
    rows = [
        (group_id, float(group_id + x), float(x))
        for group_id in range(201)
        for x in (-1, 1)
    ]
    train_df = frame("part INT, dynasty_value DOUBLE, racr DOUBLE", *rows).coalesce(1)
    models = experiments.GroupedRidge(
        train_df,
        ["racr"],
        {group_id: [group_id] for group_id in range(201)} | {-1: [0, 200]},
    )
    scoring_df = frame(
        "fit INT, dynasty_value DOUBLE, racr DOUBLE",
        *((model_id, 0.0, 3.0) for model_id in range(-1, 201)),
    )
    predictions = [
        prediction
        for _, prediction in collect_sorted_rows(
            models.transform(scoring_df), "fit", PREDICTED
        )
    ]
    assert predictions == pytest.approx([102.4, *range(2, 203)])


def test_walk_forward_validation_is_empty_for_single_season(table):
    assert (
        experiments.run_walk_forward_validation(table.where("season = 2020")).collect()
        == []
    )
