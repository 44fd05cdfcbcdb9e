"""Tests for large-scale gradient boosting against MLlib, using synthetic data with a known signal."""

import gc
import subprocess
import sys

import numpy as np
import pytest
from pyspark import RDD, cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from yardline.models import boosting
from yardline.models.boosting import GradientBoostingEstimator
from yardline.models.selection import evaluate
from yardline.models.split import TEST, TRAIN, VALIDATION, split_by_season
from yardline.models.trainer import BOOSTING_SETTINGS, MLLIB_BOOSTING_ROWS, Trainer
from yardline.models.trees import bin_rows
from yardline.plans.rankings import PREDICTED

FEATURE_COLUMNS = ["a", "b", "flat", "rare", "c"]


@pytest.fixture(scope="module")
def rows(frame):
    """Return training data with low-cardinality features, so each distinct value gets its own bin."""
    rng = np.random.default_rng(1)
    (a, b, c), rare = (
        rng.integers([[30], [12], [5]], size=(3, 3000)),
        rng.random(3000) < 0.02,
    )
    y = a * b + 50 * rare - 9 * c + rng.normal(0, 5, 3000)
    schema = ", ".join(f"{name} DOUBLE" for name in ["id", *FEATURE_COLUMNS, "y"])
    return frame(
        schema,
        *map(
            tuple, np.column_stack([np.arange(3000), a, b, np.ones(3000), rare, c, y])
        ),
    )


@pytest.fixture(scope="module")
def trainer(spark):
    df = spark.range(MLLIB_BOOSTING_ROWS + 5000).selectExpr(
        "string(id) AS player_id",
        "int(IF(id < 4000, 2022 + id % 2, 2021)) AS season",
        "pmod(xxhash64(id), 100000) / 1000 AS fantasy_points_ppr",
        "pmod(xxhash64(id, 1), 1000) / 1000 AS racr",
        "2 * fantasy_points_ppr + pmod(xxhash64(id, 2), 40) AS dynasty_value",
    )
    return Trainer(split_by_season(df))


def fit(rows, **params):
    binned = bin_rows(
        rows, ["id"], FEATURE_COLUMNS, "y", bin_count=32, rows_per_chunk=500
    )
    return GradientBoostingEstimator(**params).fit_binned(binned, "prediction")


def collect_predictions(model, rows):
    return [
        prediction
        for _, prediction in collect_sorted_rows(
            model.transform(rows), "id", "prediction"
        )
    ]


def count_executed_stages(spark, job_group, action):
    """Run the action and return the number of stages executed, excluding skipped stages."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        1
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    )


def test_boosted_trees_match_mllib_across_caches_and_checkpoints(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 4)
    monkeypatch.setattr(boosting, "CHUNKS_PER_TASK", 2)
    params = {"maxIter": 8, "maxDepth": 4, "stepSize": 0.2}
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    actual = fit(rows, **params)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    vectors = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(rows)
    expected = GBTRegressor(labelCol="y", **params).fit(vectors)
    assert collect_predictions(actual, rows) == pytest.approx(
        collect_predictions(expected, vectors)
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    for power, loss in ((1, "absolute"), (2, "squared")):
        assert actual.mean_errors(rows, "y", power) == pytest.approx(
            expected.evaluateEachIteration(vectors, loss)
        )


def test_trees_are_independent_of_partitioning_with_duplicate_and_null_keys(
    rows, monkeypatch
):
    keyed_df = rows.withColumn("id", F.expr("nullif(id % 5, 0)"))
    params = {"maxIter": 2, "maxDepth": 3, "stepSize": 0.1}
    baseline = fit(keyed_df, **params)
    monkeypatch.setattr(boosting, "CHUNKS_PER_TASK", 1)
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    assert baseline.getOrDefault("trees") == fit(
        keyed_df.repartition(5, "b"), **params
    ).getOrDefault("trees")


def test_constant_labels_produce_no_splits(rows):
    model = fit(rows.withColumn("y", F.lit(0.1)), maxIter=2, maxDepth=2, stepSize=0.1)
    assert set(collect_predictions(model, rows)) == {0.1}
    assert not model.featureImportances.toArray().any()


def test_boosting_does_not_require_package_on_executors(rows, monkeypatch):
    task_funcs, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda rdd, *args: task_funcs.append(rdd.func) or tree_reduce(rdd, *args),
    )
    fit(rows, maxIter=2, maxDepth=1, stepSize=0.1)
    unpickle_script = "import pickle, sys; sys.modules['yardline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task_funcs[-1]),
        check=True,
    )


def test_large_input_runs_one_stage_per_tree_level(spark, trainer):
    trainer.boosting(maxIter=1)
    one_tree_stages = count_executed_stages(
        spark, "one tree", lambda: trainer.boosting(maxIter=1)
    )
    three_tree_stages = count_executed_stages(
        spark, "three trees", lambda: trainer.boosting(maxIter=3)
    )
    assert three_tree_stages - one_tree_stages == 2 * BOOSTING_SETTINGS["maxDepth"]


def test_large_input_model_matches_mllib_accuracy_and_reports_learning_curve(trainer):
    models = {
        "own": trainer.boosting(maxIter=3),
        "mllib": trainer.boosting(maxIter=3, lossType="squared"),
    }
    assert [
        isinstance(model.stages[-1], GBTRegressionModel) for model in models.values()
    ] == [False, True]
    rmse = dict(
        collect_sorted_rows(
            evaluate(models, trainer.split.part(TRAIN)), "model", "rmse"
        )
    )
    mae = dict(
        collect_sorted_rows(
            evaluate(models, trainer.split.part(VALIDATION)), "model", "mae"
        )
    )
    assert mae["own"] == pytest.approx(mae["mllib"], rel=0.02)
    curve = collect_sorted_rows(
        trainer.learning_curve(models["own"]),
        "boosting_round",
        "train_rmse",
        "validation_mae",
    )
    assert curve[-1] == pytest.approx((3, rmse["own"], mae["own"]))


def test_save_and_load_preserves_predictions(trainer, tmp_path):
    model = trainer.boosting(maxIter=2)
    model.save(str(tmp_path / "boosted"))
    before, after = (
        collect_sorted_rows(
            pipeline.transform(trainer.split.part(TEST)), "player_id", PREDICTED
        )
        for pipeline in (model, PipelineModel.load(str(tmp_path / "boosted")))
    )
    assert before == after


def test_workers_freeze_imported_objects_to_avoid_repeated_gc_scans(rows, monkeypatch):
    gc_counts, tree_reduce = [], RDD.treeReduce

    def tree_reduce_spy(rdd, *args):
        gc_counts.extend(
            rdd.map(
                lambda _: (len(gc.get_objects()), gc.get_freeze_count(), gc.unfreeze())
            ).collect()
        )
        return tree_reduce(rdd, *args)

    monkeypatch.setattr(RDD, "treeReduce", tree_reduce_spy)
    fit(rows, maxIter=1, maxDepth=2, stepSize=0.1)
    assert gc_counts and all(tracked < frozen for tracked, frozen, _ in gc_counts)
