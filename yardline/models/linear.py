"""Least squares and ridge regression using a tall-and-skinny QR (TSQR) decomposition.

Each task reduces its rows to a triangular R factor with one row per column and the same
least-squares solutions. A tree reduction then merges the factors until few remain (Demmel et
al., "Communication-optimal parallel and sequential QR and LU factorizations", 2012). One pass
supports any penalty, any feature subset and multiple groups. Unlike MLlib's solvers, this also
has a well-defined solution for collinear features, which the position indicators always are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RIDGE_PENALTY = 1.0

# Number of partitions whose R factors are merged into one at each reduction step.
FAN_IN = 64

# Singular values below this fraction of the largest are treated as rounding error.
_NUMERICAL_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """Linear model coefficients: an intercept and one weight per column."""

    intercept: float
    weights: dict[str, float]

    @property
    def sql(self) -> str:
        """SQL expression for the prediction."""
        return f"{self.intercept!r}D" + "".join(
            f" + {weight!r}D * `{name}`" for name, weight in self.weights.items()
        )


@dataclass(frozen=True)
class LinearProblem:
    """Training data reduced to the R factor of the matrix ``[1, columns, label]``.

    The columns and label are shifted by ``origin``, which is one of the training rows. This avoids
    precision loss from large means and makes constant columns exactly 0.
    """

    columns: tuple[str, ...]
    triangle: np.ndarray
    origin: np.ndarray

    @property
    def row_count(self) -> int:
        """Number of training rows, computed as the squared norm of the intercept column."""
        return round(self.triangle[0, 0] ** 2)

    def fit(
        self, penalty: float = 0.0, columns: Sequence[str] | None = None
    ) -> LinearFit:
        """Minimize the sum of squared errors plus ``penalty`` times the sum of squared weights.

        The intercept is not penalized, so it fits the first row of R exactly for any weights.
        If the solution is not unique, the minimum-norm weights are returned.
        """
        feature_cols = self.columns if columns is None else columns
        indices = np.array(
            [self.columns.index(name) for name in feature_cols], dtype=int
        )
        x = self.triangle[:, indices + 1]
        y = self.triangle[:, -1]
        augmented_x = np.vstack([x[1:], math.sqrt(penalty) * np.eye(len(feature_cols))])
        weights = np.linalg.lstsq(
            augmented_x,
            np.append(y[1:], np.zeros(len(feature_cols))),
            rcond=_NUMERICAL_TOLERANCE,
        )[0]
        intercept = (
            self.origin[-1]
            - self.origin[indices] @ weights
            + (y[0] - x[0] @ weights) / self.triangle[0, 0]
        )
        return LinearFit(float(intercept), dict(zip(feature_cols, weights.tolist())))

    def derive(self, columns: Mapping[str, LinearFit]) -> LinearProblem:
        """Return the problem for the same rows with new columns, each a linear function of the current ones."""
        transform = np.zeros((len(self.columns), len(columns)))
        for index, linear_fit in enumerate(columns.values()):
            transform[:, index] = [
                linear_fit.weights.get(name, 0.0) for name in self.columns
            ]
        matrix = np.column_stack(
            [
                self.triangle[:, 0],
                self.triangle[:, 1:-1] @ transform,
                self.triangle[:, -1],
            ]
        )
        origin = self.origin[:-1] @ transform + [
            linear_fit.intercept for linear_fit in columns.values()
        ]
        return LinearProblem(
            tuple(columns),
            _compute_r_factor(matrix),
            np.append(origin, self.origin[-1]),
        )


def pool(problems: Sequence[LinearProblem]) -> LinearProblem:
    """Merge problems into one that covers all their rows. They must share the same origin."""
    return replace(
        problems[0],
        triangle=_compute_r_factor(*(problem.triangle for problem in problems)),
    )


def build_linear_problem(
    rows: DataFrame, columns: Sequence[str], label_col: str
) -> LinearProblem:
    """Reduce the rows to a ``LinearProblem``. The feature and label columns must be non-null doubles."""
    return build_linear_problems(rows.selectExpr("*", "0 AS part"), columns, label_col)[
        0
    ]


def build_linear_problems(
    rows: DataFrame,
    columns: Sequence[str],
    label_col: str,
    origin: Sequence[float] | None = None,
) -> dict[Any, LinearProblem]:
    """Build one problem per value of the non-null, low-cardinality ``part`` column without shuffling the input rows.

    To pool problems across calls, pass the ``origin`` from the first call to the later ones.
    """

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """QR-reduce each group; only tall blocks benefit. Runs on executors, so it must not reference this package."""
        blocks, num_cols = {}, len(columns) + 2
        for batch in batches:
            group_keys = batch["part"].dictionary_encode()
            terms = batch["terms"].flatten().to_numpy().reshape(-1, num_cols)
            for index, group_key in enumerate(group_keys.dictionary):
                group_rows = terms[group_keys.indices.to_numpy() == index]
                block = np.vstack([blocks.get(group_key, group_rows[:0]), group_rows])
                blocks[group_key] = (
                    np.linalg.qr(block, mode="r") if len(block) > num_cols else block
                )
        for group_key, block in blocks.items():
            yield pa.record_batch(
                [pa.repeat(group_key, len(block)), block.tolist()], batch.schema
            )

    value_cols = [*columns, label_col]
    origin = (
        origin
        or rows.selectExpr(*(f"`{name}`" for name in value_cols)).first()
        or [0.0] * len(value_cols)
    )
    term_exprs = [
        "1D",
        *(
            f"`{name}` - {offset!r}D"
            for name, offset in zip(value_cols, origin, strict=True)
        ),
    ]
    terms_df = rows.selectExpr("part", f"array({', '.join(term_exprs)}) AS terms")
    num_partitions, reduced_df = terms_df.rdd.getNumPartitions(), terms_df.mapInArrow(
        reduce_partition, terms_df.schema
    )
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        reduced_df = reduced_df.repartition(num_partitions).mapInArrow(
            reduce_partition, terms_df.schema
        )
    return {
        batch["part"][0].as_py(): LinearProblem(
            tuple(columns),
            _compute_r_factor(batch["terms"].to_pylist()),
            np.array(origin),
        )
        for batch in reduce_partition(reduced_df.toArrow().to_batches())
    }


def _compute_r_factor(*blocks: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(blocks), mode="r")
