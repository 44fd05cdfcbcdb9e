"""Best-fit bin packing of documents into training sequences, keeping conflicting chunks apart.

A document is split only if it exceeds the bin capacity (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Two chunks *conflict* if they share a source or a duplicate cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.llm.staging import StagingArea
from yardline.operators.ranking import with_rank

_PIECE_COLUMNS = ("doc_id", "source", "cluster", "token_start", "n_tokens")


def pack_into_bins(
    docs: DataFrame, capacity: int = 2048, pool_size: int = 4096
) -> DataFrame:
    """Pack rows of ``doc_id``, ``source``, ``cluster`` and ``n_tokens`` into bins of ``capacity`` tokens.

    Returns one row per chunk with those columns, its ``token_start`` in the document, its ``bin_id`` and
    its ``bin_offset``. Chunks are distributed by hash into pools of ``pool_size``, which are packed independently.
    Each pool therefore reflects the corpus's source mix, and a hot source or cluster cannot skew pool sizes.

    A null source or cluster never conflicts. Rows with no tokens or a null token count are dropped.
    Duplicate rows are each packed. Ties are broken by hash, so the result does not depend on partitioning.
    Oversized documents yield full chunks plus a remainder. Other columns are ignored, and empty input yields no bins.
    """
    with StagingArea(docs.sparkSession) as staging:
        chunks = (
            staging.store(
                docs.selectExpr(
                    "doc_id", "source", "cluster", "bigint(n_tokens) AS n_tokens"
                )
            )
            .filter("n_tokens > 0")
            .withColumn(
                "token_start",
                F.expr(f"explode(sequence(0L, n_tokens - 1, {capacity}L))"),
            )
            .withColumn(
                "n_tokens", F.expr(f"least(n_tokens - token_start, {capacity}L)")
            )
            .select(*_PIECE_COLUMNS)
        )
        ranked_chunks = with_rank(
            chunks, [F.xxhash64(*_PIECE_COLUMNS), *_PIECE_COLUMNS], "rank"
        )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), ("rank", "ascending")]).select(
            _PIECE_COLUMNS
        )
        assignments = best_fit(
            pool["n_tokens"].to_pylist(),
            _encode_bitmasks(pool["source"]),
            _encode_bitmasks(pool["cluster"]),
            capacity,
        )
        bin_ids, offsets = np.array(assignments, np.int64).T
        return pool.append_column(
            "bin_id", [key[0].as_py() * pool_size + bin_ids]
        ).append_column("bin_offset", [offsets])

    schema = chunks.selectExpr(
        "*", "bigint(NULL) AS bin_id", "bigint(NULL) AS bin_offset"
    ).schema
    pools = ranked_chunks.withColumn(
        "pool", F.expr(f"(rank - 1) DIV {pool_size}")
    ).groupBy("pool")
    return pools.applyInArrow(pack_pool, schema)


def best_fit(
    sizes: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Return each item's bin ID and offset, given its size and its source and cluster bitmasks.

    Open bins are sorted by remaining capacity. The search starts at the fullest bin that
    fits the item and continues until it finds one with no source or cluster conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    assignments, bin_count = [], 0
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, bin_sources, bin_clusters = open_bins[index]
            if not (bin_sources & source_mask or bin_clusters & cluster_mask):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = bin_count
            bin_sources = 0
            bin_clusters = 0
            bin_count += 1
        assignments.append((bin_id, capacity - remaining))
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    bin_sources | source_mask,
                    bin_clusters | cluster_mask,
                ),
            )
    return assignments


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in a pool as a one-hot bitmask, and nulls as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
