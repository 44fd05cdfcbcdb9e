"""Select the best candidate model by validation error, and compare two selection runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.aggregates import regression_metrics
from yardline.models.split import TEST, VALIDATION
from yardline.models.trainer import CANDIDATES, FOREST, Trainer
from yardline.plans import rankings
from yardline.plans.features import LABEL
from yardline.session import materialize, create_small_df

_LEADERBOARD_SCHEMA = """model STRING, candidate_order INT, row_count BIGINT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE,
    mae_rank INT, is_best BOOLEAN, test_mae DOUBLE, test_rmse DOUBLE, test_r2 DOUBLE"""


@dataclass(frozen=True)
class ModelSelectionResult:
    """The fitted candidates, their metrics, and the best model's predictions for the test season."""

    trainer: Trainer
    models: dict[str, PipelineModel]
    winner: str
    winning_mae: float
    leaderboard: DataFrame
    test_outcomes: DataFrame

    @cached_property
    def importances(self) -> DataFrame:
        """Random forest feature importances. The forest is fitted on demand if it was not a candidate."""
        return self.trainer.importances(
            self.models.get(FOREST) or self.trainer.forest()
        )


def evaluate(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Compute row_count, mae, rmse and r2 for each ``model`` in a single scan of the labelled data."""
    stack_args = []
    for index, (name, model) in enumerate(models.items()):
        df = model.transform(df).selectExpr(
            *df.columns, f"{rankings.PREDICTED} AS prediction_{index}"
        )
        stack_args += [F.lit(name), F.col(f"prediction_{index}")]
    predictions_df = df.select(
        LABEL, F.stack(F.lit(len(models)), *stack_args).alias("model", "predicted")
    )
    return predictions_df.groupBy("model").agg(
        *regression_metrics(F.col(LABEL), F.col("predicted"))
    )


def select_best_model(
    trainer: Trainer, candidates: Sequence[str] = CANDIDATES
) -> ModelSelectionResult:
    """Fit the candidates and select the one with the lowest validation MAE. Only that model is scored on the test set."""
    models = trainer.fit_all(candidates)
    validation_metrics = {
        row.model: row
        for row in evaluate(models, trainer.split.part(VALIDATION)).collect()
    }
    ranked_names = sorted(candidates, key=lambda name: validation_metrics[name].mae)
    best_name = ranked_names[0]

    test_errors_df = materialize(
        rankings.compute_prediction_errors(
            models[best_name].transform(trainer.split.part(TEST))
        )
    )
    test_summary = test_errors_df.agg(
        *regression_metrics(F.col(rankings.ACTUAL), F.col(rankings.PREDICTED))
    ).first()

    def build_leaderboard_row(order: int, name: str) -> tuple:
        metrics = validation_metrics[name]
        test_metrics = (
            (test_summary.mae, test_summary.rmse, test_summary.r2)
            if name == best_name
            else (None, None, None)
        )
        rank = ranked_names.index(name) + 1
        return (
            name,
            order,
            metrics.row_count,
            metrics.mae,
            metrics.rmse,
            metrics.r2,
            rank,
            name == best_name,
            *test_metrics,
        )

    leaderboard_rows = [
        build_leaderboard_row(order, name)
        for order, name in enumerate(candidates, start=1)
    ]
    leaderboard_df = create_small_df(
        test_errors_df.sparkSession, leaderboard_rows, _LEADERBOARD_SCHEMA
    )
    return ModelSelectionResult(
        trainer,
        models,
        best_name,
        validation_metrics[best_name].mae,
        leaderboard_df,
        test_errors_df,
    )


def compare_leaderboards(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Compare validation metrics for models present in both runs. A negative mae_delta is an improvement."""
    v1_df = first_df.selectExpr(
        "model", "mae AS mae_v1", "r2 AS r2_v1", "mae_rank AS v1_rank"
    )
    v2_df = second_df.selectExpr("model", "mae AS mae_v2", "r2 AS r2_v2")
    return v1_df.join(v2_df, "model").selectExpr(
        "model",
        "mae_v1",
        "mae_v2",
        "mae_v2 - mae_v1 AS mae_delta",
        "r2_v1",
        "r2_v2",
        "r2_v2 - r2_v1 AS r2_delta",
        "v1_rank",
    )


def compare_importances(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Compare the importance and rank of every feature in either run. Values are null for a run that lacks the feature."""
    v1_df = first_df.selectExpr(
        "feature", "importance AS importance_v1", "importance_rank AS rank_v1"
    )
    v2_df = second_df.selectExpr(
        "feature", "importance AS importance_v2", "importance_rank AS rank_v2"
    )
    return v1_df.join(v2_df, "feature", "full").selectExpr(
        "*", "importance_v2 - importance_v1 AS importance_delta"
    )
