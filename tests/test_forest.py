"""Test the large-dataset random forest against MLlib on synthetic data with a known signal."""

import subprocess
import sys
from functools import partial

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from yardline.models import forest
from yardline.models.forest import RandomForestEstimator, ForestModel
from yardline.models.selection import evaluate
from yardline.models.split import TEST, VALIDATION, split_by_season
from yardline.models.trainer import MLLIB_FOREST_ROWS, Trainer
from yardline.plans.rankings import PREDICTED

FEATURE_COLUMNS = ["a", "b", "rare", "flat"]


@pytest.fixture(scope="module")
def rows(frame):
    """Build training data where each feature value gets its own bin and the label is constant for small ``a``."""
    rng = np.random.default_rng(1)
    a = rng.integers(30, size=3000)
    b = rng.integers(12, size=3000)
    rare = rng.random(3000) < 0.02
    y = np.where(a < 12, 0.1, 40 + a * b + 50 * rare + rng.normal(0, 5, 3000))
    schema = "id DOUBLE, a DOUBLE, b DOUBLE, rare DOUBLE, flat DOUBLE, y DOUBLE"
    return frame(
        schema,
        *map(tuple, np.column_stack([np.arange(3000), a, b, rare, np.ones(3000), y]))
    )


@pytest.fixture
def several_blocks(monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_CHUNK", 600)
    monkeypatch.setattr(forest, "CHUNKS_PER_BLOCK", 2)


def fit(rows, **params):
    return RandomForestEstimator(seed=42, **params).fit(
        rows, ["id"], FEATURE_COLUMNS, "y", "prediction"
    )


def collect_predictions(model, rows):
    return [
        prediction
        for _, prediction in collect_sorted_rows(
            model.transform(rows), "id", "prediction"
        )
    ]


def test_single_tree_without_bootstrap_matches_mllib(rows, several_blocks):
    assembled_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(rows)
    expected = DecisionTreeRegressor(labelCol="y", maxDepth=8).fit(assembled_df)
    actual = fit(rows, numTrees=1, maxDepth=8, bootstrap=False)
    assert collect_predictions(actual, rows) == pytest.approx(
        collect_predictions(expected, assembled_df)
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-4
    )
    assert actual.featureImportances[3] == 0


def test_fit_ignores_partitioning_and_parallelism_with_duplicate_or_null_keys(
    spark, rows, several_blocks, monkeypatch
):
    duplicate_keys_df = rows.withColumn("id", F.expr("nullif(id % 5, 0)"))
    first_model = fit(duplicate_keys_df, numTrees=3, maxDepth=3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    second_model = fit(duplicate_keys_df.repartition(5, "b"), numTrees=3, maxDepth=3)
    trees = first_model.getOrDefault("trees")
    assert trees == second_model.getOrDefault("trees")
    assert len(set(map(tuple, trees["leaves"]))) == 3


def test_constant_labels_produce_no_splits(rows):
    model = fit(rows.withColumn("y", F.lit(0.1)), numTrees=3, maxDepth=2)
    assert set(collect_predictions(model, rows)) == {0.1}
    assert not model.featureImportances.toArray().any()


def test_forest_does_not_require_package_on_executors():
    unpickle_script = "import pickle, sys; sys.modules['yardline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(RandomForestEstimator(1, 1, 0)),
        check=True,
    )


def test_large_dataset_forest_matches_mllib_accuracy_and_can_be_saved(spark, tmp_path):
    df = spark.range(MLLIB_FOREST_ROWS + 5000).selectExpr(
        "string(id) AS player_id",
        "int(IF(id < 4000, 2022 + id % 2, 2021)) AS season",
        "pmod(xxhash64(id), 100000) / 1000 AS fantasy_points_ppr",
        "pmod(xxhash64(id, 1), 1000) / 1000 AS racr",
        "2 * fantasy_points_ppr + pmod(xxhash64(id, 2), 40) AS dynasty_value",
    )
    trainer = Trainer(split_by_season(df))
    model = trainer.forest(numTrees=4, maxDepth=5)
    assert isinstance(model.stages[-1], ForestModel)
    mllib_model = trainer._fit_trees(
        RandomForestRegressor(
            numTrees=4, maxDepth=5, featureSubsetStrategy="all", seed=42
        )
    )
    mae = dict(
        collect_sorted_rows(
            evaluate(
                {"own": model, "mllib": mllib_model}, trainer.split.part(VALIDATION)
            ),
            "model",
            "mae",
        )
    )
    assert mae["own"] == pytest.approx(mae["mllib"], rel=0.02)
    assert (
        trainer.importances(model).filter("importance > 0.99").first().feature
        == "fantasy_points_ppr"
    )
    model.save(str(tmp_path / "forest"))
    before, after = (
        collect_sorted_rows(
            pipeline.transform(trainer.split.part(TEST)), "player_id", PREDICTED
        )
        for pipeline in (model, PipelineModel.load(str(tmp_path / "forest")))
    )
    assert before == after


def test_aggregation_task_freezes_gc_for_imported_objects():
    task = cloudpickle.dumps(
        partial(
            RandomForestEstimator(1, 1, 0)._sum, np.arange(1), np.zeros((1, 0)), 1, []
        )
    )
    worker_script = """import gc, pickle, sys
list(pickle.load(sys.stdin.buffer)())
assert len(gc.get_objects()) < gc.get_freeze_count()"""
    subprocess.run([sys.executable, "-c", worker_script], input=task, check=True)
