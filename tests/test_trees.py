"""Tests that histograms of binned features match row-by-row reference sums."""

import numpy as np
import pytest

from yardline.models.trees import (
    SPLIT_DTYPE,
    find_best_splits,
    compute_histogram_indices,
    assign_rows_to_nodes,
    build_histograms,
    count_aggregated_nodes,
    add_sibling_histograms,
)


@pytest.mark.parametrize(
    ("width", "bin_count"), [(1, 32), (4, 2), (4, 16), (5, 32), (3, 90), (2, 255)]
)
def test_histograms_match_reference_at_each_level_with_or_without_feature_pairing(
    width, bin_count
):
    rng = np.random.default_rng(1)
    bins = rng.integers(bin_count, size=(width, 4000), dtype=np.uint8)
    row_indices = np.arange(4000)
    labels = bins.sum(axis=0) + np.rint(rng.normal(0, 9, 4000))
    weights = rng.poisson(size=4000)
    splits = np.zeros(0, SPLIT_DTYPE)
    nodes = np.zeros(4000, int)
    histograms = None
    for level in range(10):
        histogram_indices = compute_histogram_indices(
            bins, count_aggregated_nodes(len(splits)), bin_count
        )
        aggregated = build_histograms(
            [(bins, histogram_indices, labels, weights)], splits, width, bin_count
        )
        histograms = (
            add_sibling_histograms(aggregated, histograms, splits)
            if level
            else aggregated
        )
        expected = np.zeros((width, 2**level, bin_count), complex)
        np.add.at(
            expected,
            (np.arange(width)[:, None], nodes, bins),
            weights * (1 + 1j * labels),
        )
        assert np.array_equal(histograms, expected)
        best_splits = find_best_splits(histograms, noise=0)
        nodes = 2 * nodes + (
            bins[best_splits["feature"][nodes], row_indices] > best_splits["bin"][nodes]
        )
        splits = np.concatenate([splits, best_splits])
        assert np.array_equal(assign_rows_to_nodes(splits, bins), nodes)
