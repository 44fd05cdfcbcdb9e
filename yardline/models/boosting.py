"""Gradient-boosted trees for large datasets, trained with one shuffle-free Spark job per tree level.

The binned rows and their residuals stay cached on the executors. Each task aggregates its chunks into
histograms whose size is independent of the row count, and the merged histograms determine the splits.

Residuals are quantized to integers, using a step so small that their sum just fits in a double. All
sums are therefore exact, and the trees do not depend on how the chunks are partitioned across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.models.trees import (
    NUMERICAL_TOLERANCE,
    SPLIT_DTYPE,
    BinnedRows,
    TreeModel,
    find_best_splits,
    supports_tree_params,
    compute_histogram_indices,
    to_feature_array,
    repartition_chunks,
    assign_rows_to_nodes,
    prepare_worker,
    build_histograms,
    count_aggregated_nodes,
    predict_per_tree,
    unpack_chunk,
    add_sibling_histograms,
)

# Tasks subtract recent trees on the fly. At these intervals, residuals are re-cached and their lineage is truncated.
TREES_PER_CACHE, TREES_PER_CHECKPOINT = 10, 50

# Launching a task costs more than aggregating this many chunks, so small inputs leave cores free for other jobs.
CHUNKS_PER_TASK = 8

# Number of task histograms merged by a single reducer in ``treeReduce``.
FAN_IN = 64

# A chunk is (bins, residuals); a tree is (splits, leaves).
Chunk = Tree = tuple[np.ndarray, np.ndarray]


class BoostedModel(TreeModel):
    """A pipeline stage that appends the sum of its trees' predictions as a column. The trees are saved with it."""

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total split gain."""
        trees = self.getOrDefault(self.trees)
        gains = np.bincount(
            np.ravel(trees["features"]),
            np.ravel(trees["gains"]),
            len(self.getInputCols()),
        )
        return DenseVector(gains / (gains.sum() or 1))

    def mean_errors(self, rows: DataFrame, label_col: str, power: int) -> list[float]:
        """Return the mean of ``abs(error) ** power`` after each boosting iteration."""
        trees = self._arrays()

        def sum_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels, predictions = batch["label"].to_numpy(), accumulate(
                    predict_per_tree(batch["cells"], *trees)
                )
                errors = [
                    (np.abs(labels - predicted) ** power).sum()
                    for predicted in predictions
                ]
                yield pa.record_batch(
                    {
                        "tree": range(len(errors)),
                        "error": errors,
                        "rows": [len(batch)] * len(errors),
                    }
                )

        labelled_df = rows.select(
            F.col(label_col).cast("double").alias("label"),
            to_feature_array(self.getInputCols()).alias("cells"),
        )
        errors_df = labelled_df.mapInArrow(
            sum_errors, "tree LONG, error DOUBLE, rows LONG"
        )
        return [
            mean
            for _, mean in sorted(
                errors_df.groupBy("tree").agg(F.sum("error") / F.sum("rows")).collect()
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self._arrays()

        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(sum(predict_per_tree(rows, *trees)))

        prediction = F.arrow_udf(predict, "double")(
            to_feature_array(self.getInputCols())
        )
        return dataset.withColumn(self.getPredictionCol(), prediction)


@dataclass(frozen=True)
class GradientBoostingEstimator:
    """Gradient boosting with squared-error loss. Rows and features are not subsampled, so ``seed`` has no effect.

    The parameters and algorithm follow MLlib: the first tree fits the labels with weight 1, and
    each subsequent tree fits twice the residuals with weight ``stepSize``.
    """

    maxIter: int
    maxDepth: int
    stepSize: float
    seed: int = 0
    maxBins: int = 32

    @classmethod
    def supports(cls, params: dict[str, object]) -> bool:
        """Return whether ``params`` are valid, bins fit in a byte, and trees are shallow enough to store densely."""
        if not params.keys() <= cls.__dataclass_fields__.keys():
            return False
        estimator = cls(**params)
        return (
            estimator.maxIter >= 1
            and 0 < estimator.stepSize <= 1
            and supports_tree_params(estimator.maxDepth, estimator.maxBins)
        )

    def fit_binned(self, rows: BinnedRows, output: str) -> BoostedModel:
        """Fit a model with prediction column ``output`` on all rows, which must be binned into ``maxBins`` bins."""
        # No tree increases the squared error, so the mean absolute residual never exceeds the label range.
        label_range = rows.greatest - rows.least
        scale = 2.0 ** (math.frexp(label_range * rows.row_count)[1] - 52)

        def quantize_labels(chunk: Chunk) -> Chunk:
            return chunk[0], np.rint(chunk[1] / scale)

        cores = rows.blocks.sparkSession.sparkContext.defaultParallelism
        task_count = min(
            math.ceil(rows.chunk_count / CHUNKS_PER_TASK),
            cores * math.ceil(rows.block_count / cores),
        )
        chunks = (
            repartition_chunks(rows.blocks, task_count)
            .rdd.map(lambda row: unpack_chunk(row.bins, row.labels))
            .map(quantize_labels)
        )
        splits, leaves = map(
            np.stack,
            zip(
                *self._grow(
                    chunks, len(rows.columns), NUMERICAL_TOLERANCE * label_range / scale
                )
            ),
        )

        leaves *= scale
        leaves[0] += rows.least
        splits["gain"][0] *= scale**2
        splits["gain"][1:] *= (2 * scale) ** 2
        return BoostedModel(
            inputCols=rows.columns,
            predictionCol=output,
            trees=rows.as_trees(splits, leaves),
        )

    def _grow(self, chunks: RDD[Chunk], width: int, noise: float) -> list[Tree]:
        """Train all trees. Each cached RDD is unpersisted once training a tree has materialized the next one."""
        trees = []
        pending_trees = ()
        cached_rdds = [chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        try:
            for iteration in range(self.maxIter):
                if len(pending_trees) == TREES_PER_CACHE:
                    chunks, pending_trees = (
                        chunks.map(partial(_update_residuals, pending_trees)),
                        (),
                    )
                    cached_rdds.append(
                        chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                    if iteration % TREES_PER_CHECKPOINT == 0:
                        chunks.checkpoint()
                splits = self._splits(
                    chunks.map(partial(_update_residuals, pending_trees)), width, noise
                )
                weight = 2 * self.stepSize if iteration else 1
                trees.append(
                    (
                        splits,
                        np.rint(weight * splits["means"][len(splits) // 2 :].ravel()),
                    )
                )
                pending_trees += (trees[-1],)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return trees

    def _splits(self, chunks: RDD[Chunk], width: int, noise: float) -> np.ndarray:
        """Fit one tree to the residuals, level by level, and return its splits."""
        splits = np.zeros(0, SPLIT_DTYPE)
        histograms = None
        reduce_depth = max(math.ceil(math.log(chunks.getNumPartitions(), FAN_IN)), 1)
        for level in range(self.maxDepth):
            aggregated = chunks.mapPartitions(
                partial(_sum, splits, width, self.maxBins)
            ).treeReduce(add, reduce_depth)
            histograms = (
                add_sibling_histograms(aggregated, histograms, splits)
                if level
                else aggregated
            )
            splits = np.concatenate([splits, find_best_splits(histograms, noise)])
        return splits


def _update_residuals(trees: Iterable[Tree], chunk: Chunk) -> Chunk:
    bins, residuals = chunk
    for splits, leaves in trees:
        residuals = residuals - leaves.take(
            assign_rows_to_nodes(splits, bins), mode="wrap"
        )
    return bins, residuals


def _sum(
    splits: np.ndarray, width: int, bin_count: int, chunks: Iterable[Chunk]
) -> Iterator[np.ndarray]:
    prepare_worker()
    node_count = count_aggregated_nodes(len(splits))
    indexed_chunks = (
        (bins, compute_histogram_indices(bins, node_count, bin_count), residuals, None)
        for bins, residuals in chunks
    )
    yield build_histograms(indexed_chunks, splits, width, bin_count)
