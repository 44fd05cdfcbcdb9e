"""Ridge regression experiments that fit many models. Each experiment shares data passes across its fits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.models.linear import (
    RIDGE_PENALTY,
    LinearFit,
    LinearProblem,
    build_linear_problems,
    pool,
)
from yardline.models.scaling import FeatureScale, fit_scalings
from yardline.models.selection import evaluate
from yardline.models.split import TRAIN, VALIDATION, DatasetSplit, get_usable_features
from yardline.models.trainer import PREVIOUS_POINTS, Trainer
from yardline.operators.joins import join_dimension
from yardline.plans.features import FEATURE_GROUPS, LABEL
from yardline.plans.rankings import PREDICTED
from yardline.session import materialize_by_column, run_concurrently, create_small_df
from yardline.sources.raw import get_distinct_seasons

# Feature groups that each come from a separate data source.
ADDITIONAL_SOURCES = ("injury", "draft", "combine", "college")

_PARTS_PER_PASS = 32

_ERROR_EXPR = f"{PREDICTED} - {LABEL}"
_MODEL_SCHEMA = "train_rows BIGINT, intercept DOUBLE, terms ARRAY<STRUCT<fill_value DOUBLE, center DOUBLE, weight DOUBLE>>"


class GroupedRidge:
    """Multiple ridge models trained on subsets of one table, each with its own imputation and scaling.

    The ``part`` column groups the training rows, and ``parts_by_model`` maps each model id to the parts
    it is trained on. Model ids and parts must have the same type. Each part is aggregated once, regardless
    of how many models use it, and each pass holds at most ``_PARTS_PER_PASS`` parts in memory.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        parts_by_model: Mapping[Any, Sequence],
    ):
        model_parts = [
            (model_id, part)
            for model_id, parts in parts_by_model.items()
            for part in parts
        ]
        used_parts = sorted({part for _, part in model_parts})
        spark = train_df.sparkSession
        part_type = train_df.schema["part"].dataType.simpleString()
        train_df = train_df.filter(F.col("part").isin(used_parts))
        jobs = {
            "scalings": lambda: fit_scalings(
                train_df,
                features,
                create_small_df(
                    spark, model_parts, f"fit {part_type}, part {part_type}"
                ),
            ),
            "problems": lambda: _build_unimputed_problems(
                train_df, features, used_parts
            ),
        }
        scalings, problems = run_concurrently(spark, jobs).values()

        models = []
        for model_id, scaling in scalings.items():
            unimputed = pool(
                [
                    problems[part]
                    for part in parts_by_model[model_id]
                    if part in problems
                ]
            )
            model = unimputed.derive(
                {scale.feature: _build_standardizer(scale) for scale in scaling}
            ).fit(RIDGE_PENALTY)
            terms = dict.fromkeys(features, (0.0, 0.0, 0.0))
            for scale in scaling:
                terms[scale.feature] = (
                    scale.fill_value,
                    scale.center,
                    model.weights[scale.feature] / scale.scale,
                )
            models.append(
                (model_id, unimputed.row_count, model.intercept, list(terms.values()))
            )
        self._features = features
        self._term_count = len(models) * len(features)
        self._models = create_small_df(
            spark, models, f"fit {part_type}, {_MODEL_SCHEMA}"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction and ``train_rows`` of the model identified by each row's ``fit``; drop unmatched rows.

        The dot product loops over an array because unrolling it per feature generates code too large to JIT-compile.
        """
        values = ", ".join(f"double(`{name}`)" for name in self._features)
        products = f"zip_with(array({values}), terms, (x, t) -> (coalesce(x, t.fill_value) - t.center) * t.weight)"
        prediction = f"aggregate({products}, intercept, (total, product) -> total + product) AS {PREDICTED}"
        joined_df = join_dimension(
            df, self._models, ["fit"], [LABEL], "inner", dimension_rows=self._term_count
        )
        return joined_df.selectExpr(*df.columns, "train_rows", prediction)


def _build_unimputed_problems(
    train_df: DataFrame, features: Sequence[str], parts: Sequence
) -> dict[Any, LinearProblem]:
    """Build a linear problem for each part, with nulls set to 0 and a missing-value indicator per feature.

    An imputed and scaled feature is a linear function of those two columns, so it can be derived afterwards.
    """
    exprs = {name: f"coalesce(`{name}`, 0D)" for name in features}
    exprs |= {f"{name}_missing": f"double(`{name}` IS NULL)" for name in features}
    encoded_df = train_df.selectExpr(
        "part", LABEL, *(f"{expr} AS `{name}`" for name, expr in exprs.items())
    )
    problems, origin = {}, None
    for part_batch in batched(parts, _PARTS_PER_PASS):
        problems |= build_linear_problems(
            encoded_df.filter(F.col("part").isin(*part_batch)),
            list(exprs),
            LABEL,
            origin,
        )
        origin = next((problem.origin.tolist() for problem in problems.values()), None)
    return problems


def _build_standardizer(scale: FeatureScale) -> LinearFit:
    weights = {
        scale.feature: 1 / scale.scale,
        f"{scale.feature}_missing": scale.fill_value / scale.scale,
    }
    return LinearFit(-scale.center / scale.scale, weights)


def ablate_sources(
    trainer: Trainer, groups: Sequence[str] = ADDITIONAL_SOURCES
) -> DataFrame:
    """Compute validation MAE with each feature group removed. A positive ``mae_delta`` means the group helps."""
    excluded = {"none": [], **{group: FEATURE_GROUPS[group] for group in groups}}
    feature_sets = {
        group: [name for name in trainer.features if name not in names]
        for group, names in excluded.items()
    }
    models = {
        group: trainer.ridge(features=features)
        for group, features in feature_sets.items()
    }
    mae = dict(
        evaluate(models, trainer.split.part(VALIDATION))
        .select("model", "mae")
        .collect()
    )
    return create_small_df(
        trainer.split.rows.sparkSession,
        [
            (group, len(features), mae[group], mae[group] - mae["none"])
            for group, features in feature_sets.items()
        ],
        "dropped_group STRING, feature_count INT, mae DOUBLE, mae_delta DOUBLE",
    )


def compare_group_models(
    split: DatasetSplit, column: str, values: Sequence
) -> DataFrame:
    """Compare the validation MAE of a group-specific model and the shared model for each value of ``column``."""
    shared_id = "*"
    groups = [str(value) for value in values]
    group_col = F.col(column).cast("string")
    train_df = split.part(TRAIN).withColumn(
        "part", F.when(group_col.isin(groups), group_col).otherwise(shared_id)
    )
    models = GroupedRidge(
        train_df,
        split.features,
        {**{name: [name] for name in groups}, shared_id: [*groups, shared_id]},
    )
    validation_df = split.part(VALIDATION).withColumn(
        "fit", F.explode(F.array(group_col, F.lit(shared_id)))
    )
    group_filter = f"FILTER (WHERE fit != '{shared_id}')"
    shared_filter = f"FILTER (WHERE fit = '{shared_id}')"
    return (
        models.transform(validation_df)
        .groupBy(column)
        .agg(
            F.expr(f"max(train_rows) {group_filter} AS train_rows"),
            F.expr(f"count(*) {group_filter} AS validation_rows"),
            F.expr(f"avg(abs({_ERROR_EXPR})) {group_filter} AS own_mae"),
            F.expr(f"avg(abs({_ERROR_EXPR})) {shared_filter} AS shared_mae"),
        )
        .filter("validation_rows > 0")
    )


def run_walk_forward_validation(model_table: DataFrame) -> DataFrame:
    """For each season after the first, evaluate a model trained on all earlier seasons against the baseline."""
    features = get_usable_features(model_table)
    df = materialize_by_column(model_table.select("season", LABEL, *features))
    seasons = get_distinct_seasons(df)
    earlier_seasons = {
        season: seasons[:index] for index, season in enumerate(seasons) if index
    }
    models = GroupedRidge(
        df.withColumn("part", F.col("season")), features, earlier_seasons
    )
    return (
        models.transform(df.withColumn("fit", F.col("season")))
        .groupBy("season", "train_rows")
        .agg(
            F.expr("count(*) AS scored_rows"),
            F.expr(f"avg(abs({_ERROR_EXPR})) AS ridge_mae"),
            F.expr(f"sqrt(avg(pow({_ERROR_EXPR}, 2))) AS ridge_rmse"),
            F.expr(f"avg(abs({PREVIOUS_POINTS} - {LABEL})) AS baseline_mae"),
        )
    )
