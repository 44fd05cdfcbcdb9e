"""Impute and standardize features using statistics from the training set only.

MLlib's Imputer uses an approximate median and fails on an all-null column, and its StandardScaler
divides by n - 1. This module uses the exact median, drops all-null features and divides by n.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from yardline.operators.columns import unpivot_numeric
from yardline.operators.distribution import compute_distribution

# Limits the rank error of the approximate median to 1/1000 of the row count.
_SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class FeatureScale:
    """Imputation and standardization parameters for one feature."""

    feature: str
    fill_value: float
    center: float
    scale: float

    def __post_init__(self) -> None:
        if not math.isfinite(self.center + self.scale):
            raise ValueError(
                f"Feature {self.feature} has infinite training values and cannot be scaled."
            )

    @property
    def column(self) -> str:
        """The name of the standardized column."""
        return scaled_name(self.feature)

    @property
    def sql(self) -> str:
        """SQL expression for the imputed and standardized value."""
        return f"(coalesce(`{self.feature}`, {self.fill_value!r}D) - {self.center!r}D) / {self.scale!r}D"


Scaling = Sequence[FeatureScale]


def scaled_name(feature: str) -> str:
    """Return the name of a feature's standardized column."""
    return f"scaled_{feature}"


def compute_feature_statistics(
    train_df: DataFrame, features: Sequence[str], fit_parts_df: DataFrame | None = None
) -> DataFrame:
    """Compute each feature's median and its post-imputation mean and standard deviation, skipping all-null features.

    The imputed column is a mixture of the observed values and the median, so its moments can be derived
    without another pass. If given, ``fit_parts_df`` maps each ``fit`` to the ``part`` values it is
    trained on, and the result has one row per fit and feature.
    """
    group_cols, part_cols = ([], []) if fit_parts_df is None else (["fit"], ["part"])
    unpivoted_df = unpivot_numeric(train_df, features, "feature", part_cols)
    distribution_df = compute_distribution(
        unpivoted_df,
        [*group_cols, "feature"],
        "value",
        {"fill_value": 0.5},
        pools=fit_parts_df,
    )
    mixture_df = distribution_df.filter("value_count > 0").selectExpr(
        "*", "value_count / row_count AS share", "min_value < max_value AS varies"
    )
    return mixture_df.selectExpr(
        *group_cols,
        "feature",
        "value_count AS filled_count",
        "fill_value",
        "IF(varies, share * mean_value + (1 - share) * fill_value, fill_value) AS center",
        "IF(varies, sqrt(share * variance + share * (1 - share) * pow(mean_value - fill_value, 2)), 1D) AS scale",
    )


def approximate_medians(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's approximate median in a single pass, skipping all-null features."""
    return (
        unpivot_numeric(train_df, features, "feature")
        .dropna()
        .groupBy("feature")
        .agg(
            F.count("*").alias("filled_count"),
            F.percentile_approx("value", 0.5, _SKETCH_ACCURACY).alias("approx_median"),
        )
    )


def fit_scalings(
    train_df: DataFrame, features: Sequence[str], fit_parts_df: DataFrame
) -> dict[Any, Scaling]:
    """Compute scaling parameters for each ``fit`` in ``fit_parts_df``. See ``compute_feature_statistics``."""
    stats_by_fit: dict[Any, list[Row]] = {}
    for row in compute_feature_statistics(train_df, features, fit_parts_df).collect():
        stats_by_fit.setdefault(row.fit, []).append(row)
    return {
        fit_id: _build_ordered_scaling(rows, features)
        for fit_id, rows in stats_by_fit.items()
    }


def fit_scaling(train_df: DataFrame, features: Sequence[str]) -> Scaling:
    """Compute scaling parameters for every feature with at least one non-null training value."""
    return _build_ordered_scaling(
        compute_feature_statistics(train_df, features).collect(), features
    )


def _build_ordered_scaling(
    statistics: Sequence[Row], features: Sequence[str]
) -> Scaling:
    scales = (
        FeatureScale(row.feature, row.fill_value, row.center, row.scale)
        for row in statistics
    )
    return sorted(scales, key=lambda scale: features.index(scale.feature))


def scaler(scaling: Scaling, data_type: str = "double") -> SQLTransformer:
    """Build a pipeline stage that appends the standardized columns as ``data_type``. All parameters persist with it."""
    select_exprs = "".join(
        f", {data_type}({scale.sql}) AS `{scale.column}`" for scale in scaling
    )
    return SQLTransformer(statement=f"SELECT *{select_exprs} FROM __THIS__")
