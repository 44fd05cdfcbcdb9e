"""Tests that compare the external suffix sort and its disk-backed priority queue with in-memory sorting."""

import os
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from yardline.llm.induced_sort import sort_suffixes
from yardline.llm.spill import DiskPriorityQueue

RUNS = st.lists(
    st.tuples(st.lists(st.integers(1, 4), min_size=1, max_size=5), st.integers(1, 9)),
    max_size=12,
)


def flatten_blocks(blocks):
    blocks = list(blocks)
    return [
        [value for block in blocks for value in block[field].tolist()]
        for field in (0, 1)
    ]


@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(RUNS, st.sampled_from([1, 5, 255, 300]), st.sampled_from([1, 3, 16, 4096]))
def test_suffix_order_and_lcp_match_brute_force(runs, max_lcp, block_size):
    text = [symbol for pattern, repeats in runs for symbol in pattern * repeats] + [0]
    positions, lcp = flatten_blocks(
        sort_suffixes(np.array(text, np.uint8), 5, max_lcp, block_size)
    )
    assert positions == sorted(
        range(len(text) - 1), key=lambda start: text[start:], reverse=True
    )
    suffixes = [bytes(text[start : start + max_lcp]) for start in positions]
    assert lcp == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def test_sorts_large_text_within_memory_budget():
    half = np.random.default_rng(1).integers(1, 20, 200_000)
    text = np.concatenate((half, half, [0])).astype(np.uint8)
    ranks = np.zeros(len(text), np.int64)
    next_rank = len(text)
    num_matches = 0
    tracemalloc.start()
    for positions, lcp in sort_suffixes(text, 20, 50, block=2048):
        ranks[positions] = next_rank - np.arange(len(positions))
        next_rank = next_rank - len(positions)
        num_matches = num_matches + (lcp == 50).sum()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    suffix_array = ranks[:-1].argsort()
    assert (
        np.diff(text[suffix_array].astype(np.int64) * 2**32 + ranks[suffix_array + 1])
        > 0
    ).all()
    assert num_matches == len(half) - 49
    assert peak_bytes < 16 * len(text) * 0.75


def test_queue_pops_in_priority_order_after_multilevel_merge():
    queue = DiskPriorityQueue(block=4)
    priorities = np.random.default_rng(2).permutation(9000)
    popped = []
    for run in np.split(priorities, 300):
        queue.push(np.column_stack((np.sort(run), -np.sort(run))))
    while queue:
        assert queue.least() == len(popped)
        popped += queue.pop(4).tolist()
    assert popped == [[priority, -priority] for priority in range(9000)]
