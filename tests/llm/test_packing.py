"""Tests for best-fit bin packing with conflicts: brute-force parity and packing invariants."""

import random
from collections import defaultdict
from itertools import accumulate

from tests.llm.corpora import random_text, read_texts, write_corpus
from tests.support import collect_sorted_rows
from yardline.llm import queries
from yardline.llm.packing import best_fit, pack_into_bins


def validate_bins(chunks, capacity):
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, total = accumulate(
            (chunk.n_tokens for chunk in bin_chunks), initial=0
        )
        assert [
            chunk.bin_offset for chunk in bin_chunks
        ] == offsets and total <= capacity
        for conflict_col in ("source", "cluster"):
            non_null_keys = [
                chunk[conflict_col]
                for chunk in bin_chunks
                if chunk[conflict_col] is not None
            ]
            assert len(non_null_keys) == len(set(non_null_keys))
    return bins


def test_best_fit_assigns_each_item_to_fullest_compatible_bin():
    rng = random.Random(1)
    items = [
        (rng.randint(1, 30), rng.choice([0, 1, 1, 2, 4]), 1 << rng.randrange(90))
        for _ in range(600)
    ]
    bins, expected = [], []
    for size, source, cluster in items:
        bins.append([])
        candidates = [
            (sum(other[0] for other in bin_items), -bin_id)
            for bin_id, bin_items in enumerate(bins)
            if not any(other[1] & source or other[2] & cluster for other in bin_items)
        ]
        offset, neg_bin_id = max(
            candidate for candidate in candidates if candidate[0] + size <= 40
        )
        bins[-neg_bin_id].append((size, source, cluster))
        expected.append((-neg_bin_id, offset))
    assert best_fit(*zip(*items), 40) == expected


def test_packing_with_skewed_keys_is_efficient_complete_and_independent_of_partitioning(
    frame,
):
    rng = random.Random(2)
    sizes = [rng.randint(1, 250) for _ in range(3000)]
    rows = [
        (n, f"s{n % 3 and n % 20}", n % 4 and n, size) for n, size in enumerate(sizes)
    ]
    items_df = frame(
        "doc_id LONG, source STRING, cluster LONG, n_tokens INT",
        *rows,
        (-1, "s", 1, 0),
        (-2, "s", 1, None),
    )
    packed_df = pack_into_bins(items_df, capacity=100, pool_size=1000)
    unconstrained_df = pack_into_bins(
        items_df.withColumns({"source": items_df.doc_id, "cluster": items_df.doc_id}),
        100,
        1000,
    )
    assert len(validate_bins(packed_df.collect(), 100)) < 1.05 * len(
        validate_bins(unconstrained_df.collect(), 100)
    )
    assert (
        unconstrained_df.select("bin_id").distinct().count() < 1.01 * sum(sizes) / 100
    )
    expected = [
        (n, start, min(size - start, 100))
        for n, size in enumerate(sizes)
        for start in range(0, size, 100)
    ]
    assert (
        collect_sorted_rows(packed_df, "doc_id", "token_start", "n_tokens") == expected
    )
    assert collect_sorted_rows(
        pack_into_bins(items_df.repartition(3), capacity=100, pool_size=1000)
    ) == collect_sorted_rows(packed_df)


def test_near_duplicates_from_different_sources_never_share_a_bin(spark, tmp_path):
    first, second = (f"{random_text(seed, 13)} " * 10 for seed in (1, 2))
    texts = [
        (1, first),
        (2, f"{first}more"),
        (None, second),
        (None, f"{second}more"),
        (3, random_text(3, 20)),
    ]
    chunks = queries.best_fit_packing(
        spark, write_corpus(tmp_path, texts, source=list("abcde"))
    ).collect()
    a, b, c, d, e = sorted(chunks, key=lambda chunk: chunk.source)
    assert a.bin_id != b.bin_id and c.bin_id != d.bin_id
    assert (
        a.cluster == b.cluster
        and c.cluster == d.cluster
        and len({a.cluster, c.cluster, e.cluster}) == 3
    )
    assert len(validate_bins(chunks, 2048)) == 2


def test_query_packs_every_document(spark, corpus):
    chunks = queries.best_fit_packing(spark, corpus).collect()
    validate_bins(chunks, 2048)
    packed_ids = [chunk.doc_id for chunk in chunks if chunk.token_start == 0]
    assert sorted(packed_ids, key=str) == sorted(
        (doc_id for doc_id, _ in read_texts(corpus)), key=str
    )
