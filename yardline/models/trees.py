"""Shared code for large-scale random forests and gradient boosting: feature binning, histograms and tree models.

Features are binned once, to one byte each, and trees are grown level by level from histograms.
Only the smaller of two sibling nodes is aggregated; the other's histogram is derived by subtraction from the parent.
Histogram entries are complex numbers, so one addition updates both the row count (real) and label sum (imaginary).
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import yardline
from yardline.session import materialize

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(yardline)

# Each chunk of rows is binned and sampled as one array; each block of chunks is stored as one partition.
ROWS_PER_CHUNK, CHUNKS_PER_BLOCK = 50_000, 16

# Maximum number of values, each weighted by row count, in a chunk's quantile summary of one feature.
_SUMMARY_POINTS = 1024

# Trees are stored as complete binary trees, so each level doubles their size.
_MAX_DEPTH = 10

# Highest possible bin index. Unsplit nodes use it as their threshold to send every row left.
_LAST_BIN = 255

# Features are aggregated in pairs while their joint histogram has at most this many cells and so fits the CPU cache.
_MAX_JOINT_CELLS = 2**13

# Up to this many nodes per level, evaluating every split on all rows is faster than a per-row split lookup.
_COMPARED_NODES = 16

# After freeing an array this large, the C allocator reuses smaller allocations instead of returning them to the OS.
_REUSED_BYTES = 30 * 2**20

# Differences between means below this fraction of the label range are treated as rounding error.
NUMERICAL_TOLERANCE = 1e-9

# Node i has children 2i + 1 and 2i + 2. Rows whose feature bin is above the split bin go right.
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i8"),
        ("bin", "u1"),
        ("gain", "f8"),
        ("rows", "f8", 2),
        ("means", "f8", 2),
    ]
)


class TreeModel(
    Transformer,
    HasInputCols,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base transformer for regression tree models. The trees are a Param, so they are saved with the model."""

    trees = Param(
        Params._dummy(),
        "trees",
        "per tree, its nodes' features, thresholds and gains, and its leaves",
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _arrays(self) -> list[np.ndarray]:
        trees = self.getOrDefault(self.trees)
        return [np.array(trees[name]) for name in ("features", "thresholds", "leaves")]


@dataclass(frozen=True)
class BinnedRows:
    """Materialized training data. ``blocks`` has one row per ``chunk``, with ``bins`` and min-shifted ``labels``."""

    blocks: DataFrame
    columns: list[str]
    thresholds: np.ndarray
    least: float
    greatest: float
    row_count: int
    chunk_count: int
    block_count: int

    def as_trees(self, splits: np.ndarray, leaves: np.ndarray) -> dict[str, list]:
        """Convert splits and leaves to the ``TreeModel`` format, replacing bin indices with thresholds."""
        cutoffs = self.thresholds[
            splits["feature"], np.minimum(splits["bin"], self.thresholds.shape[1] - 1)
        ]
        trees = {
            "features": splits["feature"],
            "thresholds": cutoffs,
            "gains": splits["gain"],
            "leaves": leaves,
        }
        return {name: values.tolist() for name, values in trees.items()}


def supports_tree_params(depth: int, bin_count: int) -> bool:
    """Return whether bin indices fit in a byte and the depth is small enough to store complete trees."""
    return 1 <= depth <= _MAX_DEPTH and 2 <= bin_count <= _LAST_BIN


def bin_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    bin_count: int,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    chunks_per_block: int = CHUNKS_PER_BLOCK,
) -> BinnedRows:
    """Bin the features of every row. Only ``key_cols`` may contain nulls.

    Rows are partitioned and sorted by content, so chunks are deterministic for any input partitioning or cluster.
    """
    row_count, min_label, max_label = df.select(
        F.count("*"), F.min(label_col), F.max(label_col)
    ).first()
    chunk_count = math.ceil(row_count / rows_per_chunk)
    block_count = math.ceil(chunk_count / chunks_per_block)
    hashed_df = df.select(
        F.xxhash64(*key_cols, label_col).alias("place"),
        (F.col(label_col).cast("double") - min_label).alias("label"),
        to_feature_array(feature_cols).alias("cells"),
    ).withColumn("chunk", F.pmod("place", F.lit(chunk_count)).cast("int"))
    by_chunk = hashed_df.repartitionById(chunk_count, "chunk").groupBy("chunk")

    def to_thresholds(summaries: pa.Table) -> pa.Table:
        return _compute_bin_thresholds(summaries, bin_count)

    summaries_df = by_chunk.applyInArrow(
        _summarize_chunk, "feature LONG, value DOUBLE, rows LONG"
    )
    thresholds_df = summaries_df.groupBy("feature").applyInArrow(
        to_thresholds, "feature LONG, thresholds ARRAY<DOUBLE>"
    )
    thresholds = np.array([row.thresholds for row in sorted(thresholds_df.collect())])

    def to_bins(chunk: pa.Table) -> pa.Table:
        return _bin_chunk(chunk, thresholds)

    chunks_df = by_chunk.applyInArrow(to_bins, "chunk LONG, bins BINARY, labels BINARY")
    blocks_df = materialize(repartition_chunks(chunks_df, block_count))
    return BinnedRows(
        blocks_df,
        list(feature_cols),
        thresholds,
        min_label,
        max_label,
        row_count,
        chunk_count,
        block_count,
    )


def repartition_chunks(chunks_df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute chunks evenly across partitions."""
    return chunks_df.repartitionById(
        num_partitions, (F.col("chunk") % num_partitions).cast("int")
    )


def prepare_worker() -> None:
    """Reduce the GC and allocation overhead that dominates short tasks on a reused Python worker.

    The worker runs garbage collection after every task, which scans all imported objects unless they are frozen.
    Without an allocator warm-up, it would also request fresh memory from the OS for every chunk's arrays.
    """
    if len(gc.get_objects()) > gc.get_freeze_count():
        gc.freeze()
        np.empty(_REUSED_BYTES, np.uint8)


def unpack_chunk(bin_bytes: bytes, label_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a chunk into a (features, rows) bin matrix and a label array."""
    labels = np.frombuffer(label_bytes)
    return np.frombuffer(bin_bytes, np.uint8).reshape(-1, len(labels)), labels


def to_feature_array(feature_cols: Sequence[str]) -> Column:
    """Assemble the features into a float32 array, the precision used for split comparisons."""
    return F.array(*(F.col(f"`{name}`").cast("float") for name in feature_cols))


def predict_per_tree(
    rows: pa.Array, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions for rows built by ``to_feature_array``."""
    values = rows.flatten().to_numpy()
    offsets = rows.offsets.to_numpy().astype(np.intp)
    row_starts = offsets[:-1] - offsets[0]
    for feature, threshold, leaf in zip(features, thresholds, leaves):
        nodes = np.zeros(len(rows), np.intp)
        for _ in range(len(feature).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values.take(row_starts + feature.take(nodes))
                    > threshold.take(nodes)
                )
            )
        yield leaf.take(nodes - len(feature))


def assign_rows_to_nodes(splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node that each row reaches under the given splits."""
    row_count = bins.shape[1]
    nodes = np.zeros(row_count, np.min_scalar_type(len(splits)))
    for depth in range(len(splits).bit_length()):
        level = splits[2**depth - 1 : 2 ** (depth + 1) - 1]
        if len(level) <= _COMPARED_NODES:
            right = np.zeros(row_count, bool)
            for node, (feature, split_bin) in enumerate(
                zip(level["feature"].tolist(), level["bin"].tolist())
            ):
                right |= (nodes == node) & (bins[feature] > split_bin)
        else:
            right = bins.take(
                (level["feature"] * row_count).take(nodes) + np.arange(row_count)
            ) > level["bin"].take(nodes)
        nodes += nodes + right.view(np.uint8)
    return nodes


def compute_histogram_indices(
    bins: np.ndarray, node_count: int, bin_count: int
) -> np.ndarray:
    """Return each row's histogram index per feature pair, or per feature if there are too many nodes for pairing."""
    if not _should_pair_features(node_count, bin_count):
        return bins
    indices = bins[::2] * np.uint16(bin_count)
    indices[: len(bins) // 2] += bins[1::2]
    return indices


def count_aggregated_nodes(split_count: int) -> int:
    """Return the number of nodes aggregated directly in the level that follows ``split_count`` splits."""
    return split_count // 2 + 1


def build_histograms(
    chunks: Iterable[tuple], splits: np.ndarray, feature_count: int, bin_count: int
) -> np.ndarray:
    """Build (feature, node, bin) histograms for the root, or for the smaller child of each last-level split.

    Each chunk holds its bins, their ``compute_histogram_indices``, labels and sample weights (None if unweighted).
    """
    node_count = count_aggregated_nodes(len(splits))
    features_per_hist = 2 if _should_pair_features(node_count, bin_count) else 1
    histograms = np.zeros(
        (
            math.ceil(feature_count / features_per_hist),
            node_count * bin_count**features_per_hist,
        ),
        complex,
    )
    for bins, histogram_indices, labels, weights in chunks:
        nodes = assign_rows_to_nodes(splits, bins)
        is_aggregated = _aggregated_node_mask(splits).take(nodes)
        rows = np.flatnonzero(
            is_aggregated if weights is None else is_aggregated & (weights > 0)
        )
        updates = np.empty(len(rows), complex)
        updates.real = 1 if weights is None else weights.take(rows)
        updates.imag = updates.real * labels.take(rows)
        offsets = (nodes.take(rows) >> 1).astype(
            np.min_scalar_type(histograms.shape[1])
        ) * bin_count**features_per_hist
        for histogram, indices in zip(histograms, histogram_indices):
            flat_indices = offsets + (
                indices
                if len(rows) == len(indices)
                else indices.take(rows, mode="wrap")
            )
            np.add.at(histogram, flat_indices.astype(np.intp), updates)
    if features_per_hist == 1:
        return histograms.reshape(feature_count, node_count, bin_count)
    joint = histograms.reshape(-1, node_count, bin_count, bin_count)
    return np.stack([joint.sum(axis=3), joint.sum(axis=2)], axis=1).reshape(
        -1, node_count, bin_count
    )[:feature_count]


def add_sibling_histograms(
    child_hists: np.ndarray, parent_hists: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return histograms for all leaf nodes, deriving each larger child by subtracting the smaller from its parent."""
    is_aggregated = _aggregated_node_mask(splits).reshape(-1, 2, 1)
    histograms = np.where(
        is_aggregated, child_hists[:, :, None], (parent_hists - child_hists)[:, :, None]
    )
    histograms[histograms.real == 0] = 0
    return histograms.reshape(len(parent_hists), -1, parent_hists.shape[2])


def find_best_splits(histograms: np.ndarray, noise: float) -> np.ndarray:
    """Find the split that most reduces squared error for each node. Ties go to the first feature and bin."""
    left = histograms.transpose(1, 0, 2).cumsum(axis=2)
    child_stats = np.stack([left, left[:, :, -1:] - left]).reshape(2, len(left), -1)
    counts = child_stats.real
    means = child_stats.imag / np.maximum(counts, 1)
    mean_diff = np.abs(means[0] - means[1])
    gains = (
        counts[0]
        * counts[1]
        / np.maximum(counts[0] + counts[1], 1)
        * np.where(mean_diff > noise, mean_diff**2, 0)
    )
    splits = np.zeros(len(left), SPLIT_DTYPE)
    nodes = np.arange(len(left))
    bin_count = left.shape[2]
    splits["gain"] = gains.max(axis=1)
    best = np.where(splits["gain"] > 0, gains.argmax(axis=1), bin_count - 1)
    splits["feature"], splits["bin"] = best // bin_count, np.where(
        splits["gain"] > 0, best % bin_count, _LAST_BIN
    )
    splits["rows"], splits["means"] = counts[:, nodes, best].T, means[:, nodes, best].T
    return splits


def _should_pair_features(node_count: int, bin_count: int) -> bool:
    return node_count * bin_count**2 <= _MAX_JOINT_CELLS


def _aggregated_node_mask(splits: np.ndarray) -> np.ndarray:
    """Return a mask of the leaf nodes to aggregate directly: the root, or the smaller of each sibling pair."""
    if not len(splits):
        return np.array([True])
    return (
        splits["rows"][len(splits) // 2 :].argmin(axis=1)[:, None] == np.arange(2)
    ).ravel()


def _compute_bin_thresholds(summaries: pa.Table, bin_count: int) -> pa.Table:
    """Compute thresholds for one bin per value, or else roughly equal-frequency bins, padded with the max float."""
    values, inverse = np.unique(summaries["value"].to_numpy(), return_inverse=True)
    boundaries = np.arange(len(values) - 1)
    if len(values) > bin_count:
        cum_counts = (
            np.bincount(inverse, summaries["rows"].to_numpy()).cumsum().tolist()
        )
        selected = []
        for i in boundaries.tolist():
            if (cum_counts[i] + cum_counts[i + 1]) / 2 > cum_counts[-1] * (
                len(selected) + 1
            ) / bin_count:
                selected.append(i)
        boundaries = np.array(selected, np.intp)
    thresholds = np.full(bin_count, sys.float_info.max)
    thresholds[: len(boundaries)] = (values[boundaries] + values[boundaries + 1]) / 2
    return pa.table({"feature": summaries["feature"][:1], "thresholds": [thresholds]})


def _to_feature_matrix(chunk: pa.Table) -> np.ndarray:
    return (
        chunk["cells"].combine_chunks().flatten().to_numpy().reshape(len(chunk), -1).T
    )


def _summarize_chunk(chunk: pa.Table) -> pa.Table:
    summaries = []
    for feature, column in enumerate(_to_feature_matrix(chunk)):
        values, counts = np.unique(column, return_counts=True)
        cum_counts = counts.cumsum()
        if len(values) > _SUMMARY_POINTS:
            indices = np.unique(
                cum_counts.searchsorted(np.linspace(1, len(column), _SUMMARY_POINTS))
            )
            values = values[indices]
            counts = np.diff(cum_counts[indices], prepend=0)
        summaries.append(
            pa.table(
                {
                    "feature": [feature] * len(values),
                    "value": values.astype(float),
                    "rows": counts,
                }
            )
        )
    return pa.concat_tables(summaries)


def _bin_chunk(chunk: pa.Table, thresholds: np.ndarray) -> pa.Table:
    bins = np.array(
        [
            edges.searchsorted(col)
            for edges, col in zip(thresholds, _to_feature_matrix(chunk))
        ],
        np.uint8,
    )
    labels = chunk["label"].to_numpy()
    order = np.lexsort([*bins, labels, chunk["place"].to_numpy()])
    serialized = {
        "bins": [bins[:, order].tobytes()],
        "labels": [labels[order].tobytes()],
    }
    return pa.table({"chunk": [chunk["chunk"][0].as_py()], **serialized})
