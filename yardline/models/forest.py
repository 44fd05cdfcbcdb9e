"""Distributed random forest for large datasets, trained with one Spark job per level (Panda et al., "PLANET", 2009).

At each level, a task aggregates one block of binned rows into histograms for a subset of the trees.
The histograms are then grouped by tree to find the best splits. Each tree aggregates only the rows
in its sample. Only thresholds and splits are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.models.trees import (
    CHUNKS_PER_BLOCK,
    NUMERICAL_TOLERANCE,
    ROWS_PER_CHUNK,
    SPLIT_DTYPE,
    BinnedRows,
    TreeModel,
    find_best_splits,
    bin_rows,
    supports_tree_params,
    compute_histogram_indices,
    to_feature_array,
    prepare_worker,
    build_histograms,
    count_aggregated_nodes,
    predict_per_tree,
    unpack_chunk,
    add_sibling_histograms,
)
from yardline.session import get_checkpoint_dir
from yardline.sources.paths import StoragePath

_SUMS_SCHEMA = "tree INT, block LONG, sums BINARY"
_LEVEL_SCHEMA = "tree INT, sums BINARY, splits BINARY"


class ForestModel(TreeModel):
    """Pipeline stage that appends the mean prediction of its trees. The trees are persisted with the stage."""

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the squared error reduction, averaged over the trees."""
        trees = self.getOrDefault(self.trees)
        importances = np.zeros(len(self.getInputCols()))
        for features, gains in zip(trees["features"], trees["gains"], strict=True):
            importances += np.bincount(features, gains, len(importances)) / (
                sum(gains) or 1
            )
        return DenseVector(importances / (importances.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, thresholds, leaves = self._arrays()

        def predict(rows: pa.Array) -> pa.Array:
            total = sum(predict_per_tree(rows, features, thresholds, leaves))
            return pa.array(np.clip(total / len(leaves), leaves.min(), leaves.max()))

        prediction = F.arrow_udf(predict, "double")(
            to_feature_array(self.getInputCols())
        )
        return dataset.withColumn(self.getPredictionCol(), prediction)


@dataclass(frozen=True)
class RandomForestEstimator:
    """Random forest regressor that considers all features at every split.

    Parameters mirror MLlib's, except that ``maxMemoryInMB`` only controls how many trees' histograms one task merges.
    """

    numTrees: int
    maxDepth: int
    seed: int
    maxBins: int = 32
    bootstrap: bool = True
    featureSubsetStrategy: Literal["all"] = "all"
    maxMemoryInMB: int = 256

    @classmethod
    def supports(cls, params: dict[str, object]) -> bool:
        """Return whether all params are supported, bins fit in a byte, and trees are shallow enough to store densely."""
        if not params.keys() <= cls.__dataclass_fields__.keys():
            return False
        estimator = cls(**params)
        within_limits = estimator.numTrees >= 1 and supports_tree_params(
            estimator.maxDepth, estimator.maxBins
        )
        return within_limits and estimator.featureSubsetStrategy == "all"

    def fit(
        self,
        rows: DataFrame,
        key: Sequence[str],
        columns: Sequence[str],
        label_col: str,
        output: str,
    ) -> ForestModel:
        """Fit a forest on all rows to predict ``label_col`` as ``output``. Only ``key`` columns may contain nulls.

        Rows are partitioned and sorted by content, so seeded sampling is reproducible across input layouts and clusters.
        """
        binned = bin_rows(
            rows,
            key,
            columns,
            label_col,
            self.maxBins,
            ROWS_PER_CHUNK,
            CHUNKS_PER_BLOCK,
        )
        return self.fit_binned(binned, output)

    def fit_binned(self, rows: BinnedRows, output: str) -> ForestModel:
        """Fit a forest on rows that are already discretized into ``maxBins`` bins."""
        tolerance = NUMERICAL_TOLERANCE * (rows.greatest - rows.least)
        splits = self._grow(rows.blocks, rows.block_count, len(rows.columns), tolerance)
        leaves = splits["means"][:, splits.shape[1] // 2 :].reshape(self.numTrees, -1)
        trees = rows.as_trees(
            splits, np.clip(leaves + rows.least, rows.least, rows.greatest)
        )
        return ForestModel(inputCols=rows.columns, predictionCol=output, trees=trees)

    def _grow(
        self, blocks_df: DataFrame, num_blocks: int, num_features: int, noise: float
    ) -> np.ndarray:
        """Grow all trees and return their splits. Histograms are staged in shared storage between levels."""
        spark, splits, parent_dfs = (
            blocks_df.sparkSession,
            np.zeros((self.numTrees, 0), SPLIT_DTYPE),
            [],
        )
        cores = spark.sparkContext.defaultParallelism
        tree_groups = np.array_split(
            np.arange(self.numTrees),
            min(math.ceil(2 * cores / num_blocks), self.numTrees),
        )
        scratch_dir = StoragePath(spark, get_checkpoint_dir(spark)).make_scratch_folder(
            "forest-"
        )
        try:
            for level in range(self.maxDepth):
                partial_dfs = [
                    blocks_df.mapInArrow(
                        partial(self._sum, trees, splits[trees], num_features),
                        _SUMS_SCHEMA,
                    )
                    for trees in tree_groups
                ]

                def choose_splits(histogram_table: pa.Table) -> pa.Table:
                    return self._choose(histogram_table, splits, num_features, noise)

                size_bytes = (
                    (num_blocks + 1)
                    * self.numTrees
                    * 2**level
                    * num_features
                    * self.maxBins
                    * np.dtype(complex).itemsize
                )
                num_partitions = min(
                    max(
                        cores,
                        math.ceil(size_bytes / 2**20 / max(self.maxMemoryInMB, 1)),
                    ),
                    self.numTrees,
                )
                histograms_df = reduce(
                    DataFrame.union, partial_dfs + parent_dfs
                ).repartitionById(num_partitions, "tree")
                path = str(scratch_dir.path / str(level))
                histograms_df.groupBy("tree").applyInArrow(
                    choose_splits, _LEVEL_SCHEMA
                ).write.parquet(path)
                level_df = spark.read.schema(_LEVEL_SCHEMA).parquet(path)
                split_rows = sorted(level_df.select("tree", "splits").collect())
                splits = np.hstack(
                    [
                        splits,
                        np.stack(
                            [
                                np.frombuffer(row.splits, SPLIT_DTYPE)
                                for row in split_rows
                            ]
                        ),
                    ]
                )
                parent_dfs = [level_df.selectExpr("tree", "-1L AS block", "sums")]
        finally:
            scratch_dir.remove()
        return splits

    def _sum(
        self,
        trees: np.ndarray,
        splits: np.ndarray,
        num_features: int,
        block: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield one block's histograms per tree, for the root or for the smaller child of each latest split."""
        prepare_worker()
        chunks = {
            row["chunk"]: unpack_chunk(row["bins"], row["labels"])
            for batch in block
            for row in batch.to_pylist()
        }
        if not chunks:
            return
        num_nodes = count_aggregated_nodes(splits.shape[1])
        histogram_indices = {
            chunk_id: compute_histogram_indices(bins, num_nodes, self.maxBins)
            for chunk_id, (bins, _) in chunks.items()
        }
        poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
        poisson_quantiles = poisson_cdf.searchsorted(
            (np.arange(2**16) + 0.5) / 2**16
        ).astype(np.uint8)
        weight_lookup = (
            poisson_quantiles if self.bootstrap else np.ones_like(poisson_quantiles)
        )

        def iter_weighted_chunks(tree_id: int) -> Iterator[tuple]:
            for chunk_id, (bins, labels) in sorted(chunks.items()):
                rng = np.random.default_rng([self.seed % 2**64, tree_id, chunk_id])
                weights = weight_lookup.take(
                    rng.integers(2**16, size=len(labels), dtype=np.uint16)
                )
                yield bins, histogram_indices[chunk_id], labels, weights

        for tree_id, tree_splits in zip(trees.tolist(), splits):
            histograms = build_histograms(
                iter_weighted_chunks(tree_id), tree_splits, num_features, self.maxBins
            )
            columns = {
                "tree": pa.array([tree_id], pa.int32()),
                "block": [min(chunks)],
                "sums": [histograms.tobytes()],
            }
            yield pa.record_batch(columns)

    def _choose(
        self,
        histogram_table: pa.Table,
        splits: np.ndarray,
        num_features: int,
        noise: float,
    ) -> pa.Table:
        """Combine one tree's per-block and parent histograms, and return the next level's histograms and best splits."""
        tree_id = histogram_table["tree"][0].as_py()
        shape = (num_features, -1, self.maxBins)
        sorted_buffers = (
            histogram_table["sums"][index].as_buffer()
            for index in histogram_table["block"].to_numpy().argsort()
        )
        histograms = (
            np.frombuffer(buffer, complex).reshape(shape) for buffer in sorted_buffers
        )
        if splits.size:
            parent_histograms = next(histograms)
            merged = add_sibling_histograms(
                sum(histograms), parent_histograms, splits[tree_id]
            )
        else:
            merged = sum(histograms)
        serialized = (
            merged.tobytes()
            if splits.shape[1].bit_length() + 1 < self.maxDepth
            else b""
        )
        return pa.table(
            {
                "tree": histogram_table["tree"][:1],
                "sums": [serialized],
                "splits": [find_best_splits(merged, noise).tobytes()],
            }
        )
