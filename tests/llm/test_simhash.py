"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import read_texts, split_words
from tests.support import collect_sorted_rows
from yardline.llm import queries
from yardline.llm.simhash import find_spanning_edges
from yardline.llm.staging import StagingArea


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_edges(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_simhash_dedup_matches_brute_force(spark, corpus):
    rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in read_texts(corpus)
    ]
    values = {value for _, value in rows}
    components = reference_components(values, brute_force_edges(values, 3))

    def get_component_id(value):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    actual = collect_sorted_rows(
        queries.simhash_dedup(spark, corpus), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(actual) == Counter(
        (doc_id, f"{value:016x}", get_component_id(value)) for doc_id, value in rows
    )


@pytest.mark.parametrize(("distance", "crowd"), [(3, 12), (4, 256)])
def test_spanning_edges_preserve_components_with_skewed_segments(
    spark, frame, distance, crowd
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [
        values[0] ^ rng.getrandbits(bits) << shift
        for bits, shift in [(32, 0), (16, 48), (5, 30)] * 40
    ]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    values = np.unique(np.array(values, np.uint64).view(np.int64)).tolist()
    with StagingArea(spark) as staging:
        edges = collect_sorted_rows(
            find_spanning_edges(
                frame("fingerprint LONG", *values), distance, staging, crowd
            )
        )
    assert reference_components(values, edges) == reference_components(
        values, brute_force_edges(values, distance)
    )
