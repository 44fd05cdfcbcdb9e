"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

To find pairs within Hamming distance ``d``, fingerprints are split into only ``d // 2 + 1`` segments,
so at least one segment differs in at most one bit. Each distinct segment value is indexed under all
of its variants with one wildcard bit. An equi-join on the variants finds neighbouring values, and
fingerprints with equal or neighbouring values become candidate pairs for verification.

A variant matches at most two values, so the join has no hot keys. When too many fingerprints share
a value, they form a new partition (``cell``) and the method is repeated on their remaining bits.
Every table here grows with the corpus, so only the short lists of frequent keys are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from yardline.llm import ragged
from yardline.llm.corpus import (
    filter_by_row_keys,
    apply_text_udf,
    row_key,
    dedup_sort_key,
)
from yardline.llm.staging import StagingArea
from yardline.operators.components import connected_components
from yardline.operators.joins import DISABLE_AUTO_BROADCAST_CONF, join_dimension
from yardline.session import spark_settings

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Maximum length of a candidate list that a fingerprint is verified against.
MAX_BUCKET_SIZE = 256

_SHINGLES_PER_STEP = 2**16


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, row ``key`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased shingles.
    A text shorter than ``shingle_words`` is a single shingle, and a null or blank text has fingerprint 0.
    """
    fingerprint = apply_text_udf(
        partial(_fingerprint_batch, shingle_words=shingle_words), "LONG"
    )
    return docs.select(
        "doc_id", row_key().alias("key"), fingerprint.alias("fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with ``component_id`` and ``kept`` columns.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags that row. A null id is chosen only if the
    component has no other id, and rows with the same id and text get the same result.
    """
    with spark_settings(docs.sparkSession, DISABLE_AUTO_BROADCAST_CONF), StagingArea(
        docs.sparkSession
    ) as staging:
        fingerprints = staging.store(compute_fingerprints(docs, shingle_words))
        groups = staging.store(
            fingerprints.groupBy("fingerprint").agg(
                F.min(dedup_sort_key("key")).alias("first"), F.count("*").alias("count")
            )
        )
        edges = find_spanning_edges(groups.select("fingerprint"), max_distance, staging)
        roots = connected_components(edges, "fingerprint", "linked").toDF(
            "fingerprint", "root"
        )
        components = staging.store(
            groups.join(roots, "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
        min_keys = components.groupBy("root").agg(F.min("first").alias("first"))
        representatives = join_dimension(
            components.select("fingerprint", "root"),
            min_keys,
            ["root"],
            ["fingerprint"],
            "inner",
        )
        joined = join_dimension(
            fingerprints,
            representatives,
            ["fingerprint"],
            ["key"],
            "inner",
            key_counts=groups,
        )
        result = joined.selectExpr(
            *fingerprints.columns,
            "first.doc_id AS component_id",
            "key = first.key AS kept",
        )
        return StagingArea(docs.sparkSession).store(result)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, preserving all columns regardless of their names.

    The row with the smallest id is kept, ties are broken by row key, and identical rows are deduplicated.
    Null and blank texts share a component, and empty input produces empty output.
    """
    return filter_by_row_keys(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance)
        .filter("kept")
        .select("key"),
    )


def with_clusters(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each row's ``doc_id``, the given columns, and its ``find_near_duplicates`` component as ``cluster``.

    A cluster is identified by its smallest fingerprint, which unlike a document id is never null and is
    unique across components. The texts are scanned only once.
    """
    fingerprint = apply_text_udf(
        partial(_fingerprint_batch, shingle_words=SHINGLE_WORDS), "LONG"
    )
    with spark_settings(docs.sparkSession, DISABLE_AUTO_BROADCAST_CONF), StagingArea(
        docs.sparkSession
    ) as staging:
        fingerprints = staging.store(
            docs.select("doc_id", *columns, fingerprint.alias("fingerprint"))
        )
        groups = staging.store(fingerprints.groupBy("fingerprint").count())
        edges = find_spanning_edges(groups.select("fingerprint"), MAX_DISTANCE, staging)
        roots = connected_components(edges, "fingerprint", "linked").toDF(
            "fingerprint", "cluster"
        )
        joined = join_dimension(
            fingerprints, roots, ["fingerprint"], ["doc_id"], key_counts=groups
        )
        result = joined.withColumn(
            "cluster", F.coalesce("cluster", "fingerprint")
        ).drop("fingerprint")
        return StagingArea(docs.sparkSession).store(result)


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    staging: StagingArea,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (``fingerprint``, ``linked``) edges that give the same components as all pairs within ``max_distance``."""
    n_segments = max(max_distance // 2 + 1, 2)
    cells = distinct_fingerprints.selectExpr(
        "fingerprint", "0L AS cell", "fingerprint AS rest"
    )
    remaining_bits = 64
    edge_dfs = []
    while True:
        width = remaining_bits // n_segments
        remaining_bits -= width
        segments = staging.store(_split_into_segments(cells, n_segments, width))
        groups = staging.store(segments.groupBy("family", "value").count())
        pairs = staging.store(_find_neighbouring_groups(groups, width))
        join_segments = partial(
            join_dimension,
            segments,
            on=["family", "value"],
            spread_by=["fingerprint"],
            how="inner",
            key_counts=groups,
        )
        is_oversized = (F.col("smaller_count") > max_bucket_size) & F.lit(
            remaining_bits >= n_segments
        )
        candidates = join_segments(
            pairs.filter(~is_oversized).selectExpr(
                "family", "smaller AS value", "larger"
            )
        )
        candidate_lists = candidates.groupBy("family", "value", "larger").agg(
            F.collect_list("fingerprint").alias("others")
        )
        matches_expr = f"filter(others, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance}) AS close"
        verified = join_segments(
            candidate_lists.selectExpr("family", "larger AS value", "others")
        ).selectExpr("fingerprint", matches_expr)
        forest = verified.filter("size(close) > 0").mapInArrow(
            _spanning_forest, "fingerprint LONG, linked LONG"
        )
        edge_dfs.append(staging.store(forest))
        oversized_pairs = pairs.filter(is_oversized)
        if oversized_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        values_expr = "explode(array_distinct(array(smaller, larger))) AS value"
        cell_values = oversized_pairs.selectExpr(
            "family", "xxhash64(family, smaller, larger) AS cell", values_expr
        )
        cells = join_segments(cell_values).select("fingerprint", "cell", "rest")


def _split_into_segments(cells: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Explode ``rest`` into one row per segment, with its blocking key (``family``), ``value`` and remaining bits."""
    lower_bits = "rest & (shiftleft(1L, low) - 1)"
    upper_bits = f"shiftrightunsigned(shiftrightunsigned(rest, low), {width})"
    return cells.selectExpr(
        "*", f"explode(sequence(0, {(n_segments - 1) * width}, {width})) AS low"
    ).selectExpr(
        "fingerprint",
        "xxhash64(cell, low) AS family",
        f"shiftrightunsigned(rest, low) & {2**width - 1}L AS value",
        f"({lower_bits}) | shiftleft({upper_bits}, low) AS rest",
    )


def _find_neighbouring_groups(groups: DataFrame, width: int) -> DataFrame:
    """Pair values in each ``family`` that are equal or one bit apart. ``smaller`` has fewer fingerprints."""
    variants = groups.selectExpr(
        "*", f"explode(sequence(0, {width - 1})) AS wildcard"
    ).selectExpr(
        "family",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "getbit(value, wildcard) AS bit",
        "count",
    )
    zeros = variants.filter("bit = 0").selectExpr(
        "variant", "wildcard", "family", "count AS zeros"
    )
    ones = variants.filter("bit = 1").selectExpr(
        "variant", "wildcard", "family", "count AS ones"
    )
    one_bit_pairs = zeros.join(ones, ["variant", "wildcard", "family"]).selectExpr(
        "family",
        "variant | shiftleft(bigint(ones < zeros), wildcard) AS smaller",
        "variant | shiftleft(bigint(ones >= zeros), wildcard) AS larger",
        "least(zeros, ones) AS smaller_count",
    )
    equal_pairs = groups.selectExpr(
        "family", "value AS smaller", "value AS larger", "count AS smaller_count"
    )
    return one_bit_pairs.unionByName(equal_pairs.filter("smaller_count > 1"))


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most one edge per fingerprint to avoid emitting every pair in a dense group."""
    for batch in batches:
        sources = batch["fingerprint"].take(batch["close"].value_parent_indices())
        nodes, edges = np.unique(
            np.stack((sources, batch["close"].flatten())), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
        non_roots = np.flatnonzero(nodes != nodes[roots])
        yield pa.record_batch(
            {"fingerprint": nodes[non_roots], "linked": nodes[roots[non_roots]]}
        )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = ragged.flatten_bytes(ragged.lower_ascii(texts))
    starts, stops = ragged.word_spans(data, offsets)
    word_bytes = data[~ragged.is_any_of(data, ragged.WHITESPACE)]
    normalized = np.insert(word_bytes, np.cumsum(stops - starts), ord(" ")).tobytes()
    word_starts = ragged.lengths_to_offsets(stops - starts + 1)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    row_indices = ragged.parent_indices(ragged.lengths_to_offsets(shingle_counts))
    first_words = ragged.concat_ranges(word_offsets[:-1], shingle_counts)
    shingle_starts = word_starts[first_words]
    shingle_stops = (
        word_starts[
            np.minimum(first_words + shingle_words, word_offsets[row_indices + 1])
        ]
        - 1
    )
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for chunk_start in range(0, len(row_indices), _SHINGLES_PER_STEP):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_STEP)
        bounds = zip(shingle_starts[chunk].tolist(), shingle_stops[chunk].tolist())
        hashes = np.array(
            [
                xxh64_intdigest(normalized[start:stop], HASH_SEED)
                for start, stop in bounds
            ],
            ">u8",
        )
        chunk_rows, row_starts = np.unique(row_indices[chunk], return_index=True)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        for row, row_bits in zip(chunk_rows, np.split(bits, row_starts[1:])):
            bit_counts[row] += row_bits.sum(axis=0, dtype=np.int32)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None])
        .view(">i8")
        .astype(np.int64)
    )
