"""Train the candidate models on a single dataset split."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.football import PLAYER_SEASON_KEY
from yardline.models.boosting import BoostedModel, GradientBoostingEstimator
from yardline.models.forest import RandomForestEstimator
from yardline.models.linear import RIDGE_PENALTY, LinearProblem, build_linear_problem
from yardline.models.scaling import fit_scaling, scaled_name, scaler
from yardline.models.split import TRAIN, VALIDATION, DatasetSplit
from yardline.models.trees import BinnedRows, bin_rows
from yardline.operators.ranking import top_k
from yardline.plans.features import LABEL
from yardline.plans.rankings import PREDICTED
from yardline.session import materialize, run_concurrently, create_small_df

# Candidate model names, in tie-breaking order.
BASELINE = "Naive Baseline (prev year)"
LINEAR = "Linear Regression"
RIDGE = "Ridge Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
CANDIDATES = (BASELINE, LINEAR, RIDGE, FOREST, BOOSTING)

# Baseline prediction: the player's points from the previous season.
PREVIOUS_POINTS = "coalesce(ppr_pts_prev1, 0D)"

# Tree model hyperparameters. The memory limit only controls how many nodes are processed per pass.
FOREST_SETTINGS = {
    "numTrees": 200,
    "maxDepth": 8,
    "featureSubsetStrategy": "all",
    "seed": 42,
    "maxMemoryInMB": 64,
}
# Each round removes 5 percent of the residual. MLlib fits twice the residual, so stepSize is half the learning rate.
LEARNING_RATE = 0.05
BOOSTING_SETTINGS = {
    "maxIter": 200,
    "maxDepth": 4,
    "stepSize": LEARNING_RATE / 2,
    "seed": 42,
}

# Default partition count for tree training: the base count plus one per _ROWS_PER_PARTITION training rows.
_BASE_PARTITIONS, _ROWS_PER_PARTITION = 2, 250_000

# MLlib aggregates every row for every tree at every level. Above this many training rows, use ``RandomForestEstimator``.
MLLIB_FOREST_ROWS = 20_000
# MLlib also re-caches every row for each boosted tree. Above this many training rows, use ``GradientBoostingEstimator``.
MLLIB_BOOSTING_ROWS = 20_000

_FEATURE_VECTOR_COLUMN = "feature_vector"


class Trainer:
    """Fits candidate models on a split's training set, all with the same imputation and scaling.

    Each candidate is a ``PipelineModel`` that takes rows with the raw features, adds
    ``predicted_dynasty_value``, and can be saved and loaded.

    MLlib samples per partition, so ``tree_partitions`` affects its tree models just as the seed
    does. The default depends only on the training row count, never on the hardware.
    """

    def __init__(self, split: DatasetSplit, tree_partitions: int | None = None):
        self.split = split
        self.tree_partitions = (
            tree_partitions
            or _BASE_PARTITIONS + split.sizes[TRAIN] // _ROWS_PER_PARTITION
        )
        self.scaling = fit_scaling(split.part(TRAIN), split.features)
        self.features = [scale.feature for scale in self.scaling]
        self.scaler = scaler(self.scaling)
        # Cast to float to mask rounding differences in center and scale, which depend on summation order.
        self._tree_scaler = scaler(self.scaling, "float")
        self._spark = split.rows.sparkSession
        self._columns = [scale.column for scale in self.scaling]
        self._assembler = VectorAssembler(
            inputCols=self._columns, outputCol=_FEATURE_VECTOR_COLUMN
        )
        self._linear_lock = Lock()
        self._tree_lock = Lock()
        self._binned_rows: dict[int, BinnedRows] = {}

    def fit_all(
        self, model_names: Sequence[str] = CANDIDATES
    ) -> dict[str, PipelineModel]:
        """Fit the given candidate models concurrently."""
        fit_methods: dict[str, Callable[[], PipelineModel]] = {
            BASELINE: self.baseline,
            LINEAR: self.least_squares,
            RIDGE: self.ridge,
            FOREST: self.forest,
            BOOSTING: self.boosting,
        }
        return run_concurrently(
            self._spark, {name: fit_methods[name] for name in model_names}
        )

    def baseline(self) -> PipelineModel:
        """Build a baseline that predicts the previous season's points, or the mean training label without that feature."""
        if "ppr_pts_prev1" in self.split.features:
            return PipelineModel([_build_sql_predictor(PREVIOUS_POINTS)])
        (mean_label,) = self.split.part(TRAIN).select(F.avg(LABEL)).first()
        return PipelineModel([_build_sql_predictor(f"{mean_label!r}D")])

    def least_squares(self) -> PipelineModel:
        """Fit an ordinary least squares model."""
        return self.ridge(penalty=0.0)

    def ridge(
        self, penalty: float = RIDGE_PENALTY, features: Sequence[str] | None = None
    ) -> PipelineModel:
        """Fit a ridge regression model on all retained features or on the given subset."""
        columns = (
            None if features is None else [scaled_name(feature) for feature in features]
        )
        with self._linear_lock:
            problem = self._linear_problem
        return PipelineModel(
            [self.scaler, _build_sql_predictor(problem.fit(penalty, columns).sql)]
        )

    def forest(self, **params) -> PipelineModel:
        """Fit a random forest. ``params`` are MLlib estimator parameters that override the defaults.

        Large training sets use ``RandomForestEstimator``, which builds the same kind of trees with its own
        random sampling, unless a parameter requires MLlib.
        """
        params = {**FOREST_SETTINGS, **params}
        if self.split.sizes[
            TRAIN
        ] <= MLLIB_FOREST_ROWS or not RandomForestEstimator.supports(params):
            return self._fit_trees(RandomForestRegressor(**params))
        return self._fit_binned(RandomForestEstimator(**params))

    def boosting(self, **params) -> PipelineModel:
        """Fit gradient-boosted trees. ``params`` are MLlib estimator parameters that override the defaults.

        Large training sets use ``GradientBoostingEstimator``, which builds the same trees with its own
        binning, unless a parameter requires MLlib.
        """
        params = {**BOOSTING_SETTINGS, **params}
        if self.split.sizes[
            TRAIN
        ] <= MLLIB_BOOSTING_ROWS or not GradientBoostingEstimator.supports(params):
            return self._fit_trees(GBTRegressor(**params))
        return self._fit_binned(GradientBoostingEstimator(**params))

    def importances(self, tree_model: PipelineModel) -> DataFrame:
        """Rank the retained features by importance, i.e. their fraction of the tree model's error reduction."""
        importance_rows = zip(
            self.features,
            tree_model.stages[-1].featureImportances.toArray().tolist(),
            strict=True,
        )
        importances_df = create_small_df(
            self._spark, importance_rows, "feature STRING, importance DOUBLE"
        )
        return top_k(
            importances_df,
            [F.desc("importance"), "feature"],
            len(self.features),
            "importance_rank",
        )

    def learning_curve(self, boosted_model: PipelineModel) -> DataFrame:
        """Compute the training and validation error after each boosting round, with one pass over each split."""
        ensemble = boosted_model.stages[-1]
        if isinstance(ensemble, BoostedModel):
            train_mse = ensemble.mean_errors(self._scaled(TRAIN), LABEL, power=2)
            validation_mae = ensemble.mean_errors(
                self._scaled(VALIDATION), LABEL, power=1
            )
        else:
            train_mse = ensemble.evaluateEachIteration(self._tree_rows, "squared")
            validation_mae = ensemble.evaluateEachIteration(
                self._vectors(VALIDATION), "absolute"
            )
        best_step = validation_mae.index(min(validation_mae))
        return create_small_df(
            self._spark,
            [
                (step + 1, math.sqrt(mse), validation_mae[step], step == best_step)
                for step, mse in enumerate(train_mse)
            ],
            "boosting_round INT, train_rmse DOUBLE, validation_mae DOUBLE, is_best BOOLEAN",
        )

    @cached_property
    def _linear_problem(self) -> LinearProblem:
        return build_linear_problem(
            self.scaler.transform(self.split.part(TRAIN)), self._columns, LABEL
        )

    def _scaled(self, split_name: str) -> DataFrame:
        return self._tree_scaler.transform(self.split.part(split_name))

    def _vectors(self, split_name: str) -> DataFrame:
        return self._assembler.transform(self._scaled(split_name)).select(
            *PLAYER_SEASON_KEY, LABEL, _FEATURE_VECTOR_COLUMN
        )

    @cached_property
    def _tree_rows(self) -> DataFrame:
        """Training vectors, partitioned and sorted by key so that seeded sampling is reproducible."""
        partitioned_df = self._vectors(TRAIN).repartition(
            self.tree_partitions, *PLAYER_SEASON_KEY
        )
        return materialize(
            partitioned_df.sortWithinPartitions(*PLAYER_SEASON_KEY).select(
                LABEL, _FEATURE_VECTOR_COLUMN
            )
        )

    def _fit_trees(
        self, estimator: RandomForestRegressor | GBTRegressor
    ) -> PipelineModel:
        with self._tree_lock:
            train_df = self._tree_rows
        estimator.setParams(
            featuresCol=_FEATURE_VECTOR_COLUMN, labelCol=LABEL, predictionCol=PREDICTED
        )
        return PipelineModel(
            [self._tree_scaler, self._assembler, estimator.fit(train_df)]
        )

    def _fit_binned(
        self, estimator: RandomForestEstimator | GradientBoostingEstimator
    ) -> PipelineModel:
        """Fit the estimator on binned training rows, which are cached for all models with the same ``maxBins``."""
        max_bins = estimator.maxBins
        with self._tree_lock:
            if max_bins not in self._binned_rows:
                self._binned_rows[max_bins] = bin_rows(
                    self._scaled(TRAIN),
                    PLAYER_SEASON_KEY,
                    self._columns,
                    LABEL,
                    max_bins,
                )
        return PipelineModel(
            [
                self._tree_scaler,
                estimator.fit_binned(self._binned_rows[max_bins], PREDICTED),
            ]
        )


def _build_sql_predictor(prediction_expr: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {prediction_expr} AS {PREDICTED} FROM __THIS__"
    )
