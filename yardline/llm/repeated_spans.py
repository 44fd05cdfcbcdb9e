"""Suffix-array deduplication: remove every passage that occurs more than once in the corpus.

A *window* is a substring of ``length`` bytes within one document. Identical windows must be co-located
in one shard, whose suffixes are then ordered by external-memory induced sorting:

1. A window's *anchor* is its minimizer, the smallest hash of its shorter substrings, so identical windows
   have the same anchor. Adjacent windows usually share an anchor and are shuffled as one *segment*.
2. An anchor that occurs once cannot be part of a repeat. Every other anchor derives a partition key
   (``home``) from one of its occurrences. The anchors of a duplicated passage get the same key, so
   its segments merge into one *piece*.
3. Identical pieces are deduplicated, counted and sharded by partition key. Within a shard, a suffix is a
   repeat if it shares a ``length``-byte prefix with an adjacent suffix or its piece has multiple copies.
4. A *hot* anchor (``crowded``), such as one in a licence line, would skew its shard. Its pieces are
   processed recursively with longer anchors, until the anchor is the whole window.

Hashes only affect partitioning, so a collision adds work but never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm import ragged, spill
from yardline.llm.corpus import limit_arrow_batch_size, text_bytes
from yardline.llm.induced_sort import DEFAULT_BLOCK_SIZE, sort_suffixes
from yardline.llm.staging import StagingArea
from yardline.operators.joins import salted_join

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 2**15
# Bytes of a text per partition key, so that a long document's repeats spread over many shards.
_PARTITION_BYTES = 8192
# A hot anchor is its own partition key. About one in this many is a landmark (a content-defined
# chunk boundary), as is any that immediately repeats.
_LANDMARK_SPACING = 7
# Shard alphabet: 0 terminates the text, 1 terminates a piece, and byte values start at 2.
_PIECE_END, _FIRST_BYTE = 1, 2
# Force a sort-merge join: position lists compress so well that file size underestimates broadcast size.
_MERGE_JOIN_HINT = "shuffle_merge"


@dataclass(frozen=True)
class RepeatedSpanFinder:
    """Finds the bytes covered by any substring of ``length`` bytes that occurs at more than one position.

    All occurrences count, including overlapping ones within a document, but matches never cross documents.
    Null, empty and short texts have no repeats; duplicate rows match each other. The other settings only
    affect performance: ``shard_bytes`` is the target shard size, ``block`` is the number of tuples a sorter
    handles at a time, and ``crowd`` is the segment count above which an anchor is treated as a hot key.
    """

    length: int = 200
    shard_bytes: int = 2 * 2**20
    block: int = DEFAULT_BLOCK_SIZE
    crowd: int = 256

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte ranges, and the ``kept`` bytes.

        Every input row yields one output row, even with a null id or a very long text. Other columns are ignored.
        """
        spans_df = self._marked(docs, F.col("doc_id"))
        kept_bytes = _remove_spans(whole_characters=False).cast("binary")
        return spans_df.select(
            "doc_id",
            F.length("content").cast("long").alias("n_bytes"),
            "spans",
            kept_bytes.alias("kept"),
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated spans from the documents, recomputing ``n_chars`` if that column exists.

        Characters partly covered by a span are removed too. Documents without repeats are unchanged, and
        documents left with only whitespace after removal are dropped.
        """
        spans_df = self._marked(
            docs,
            F.struct("*").withField("text", F.substring("text", 1, 0)).alias("row"),
        )
        has_repeats = F.size("spans") > 0
        # row.text was emptied above and is concatenated only to propagate nulls.
        text = F.concat("row.text", _remove_spans(whole_characters=True))
        # explode() stops the optimizer from recomputing the text expression for the filter.
        deduped_df = spans_df.select(
            "row", has_repeats.alias("is_cut"), F.explode(F.array(text)).alias("text")
        )
        row = F.col("row").withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
            row = row.withField(
                "n_chars",
                F.when(F.col("is_cut"), n_chars).otherwise(F.col("row.n_chars")),
            )
        return (
            deduped_df.filter(~F.col("is_cut") | F.col("text").rlike(r"\S"))
            .select(row.alias("row"))
            .select("row.*")
        )

    def _marked(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        """Return each document's ``passthrough`` column with its ``content`` and repeated ``spans``."""
        limit_arrow_batch_size(docs.sparkSession)
        output_staging = StagingArea(docs.sparkSession)
        texts = output_staging.store(
            docs.select(
                passthrough,
                text_bytes().alias("content"),
                F.monotonically_increasing_id().alias("text_id"),
            )
        )
        anchor_lengths = [
            math.ceil(self.length / 3),
            self.length - self.length // 12,
            self.length,
        ]
        repeats_df = self._repeats(
            texts.selectExpr("text_id", "content", "1L AS copies"),
            anchor_lengths,
            output_staging,
        )
        spans_sql = """zip_with(
            filter(ranges, (range, i) -> i = 0 OR range.start > ranges[i - 1].stop),
            filter(ranges, (range, i) -> i = size(ranges) - 1 OR ranges[i + 1].start > range.stop),
            (first, last) -> named_struct('start', first.start, 'stop', last.stop))"""
        merged_df = repeats_df.selectExpr("text_id", f"{spans_sql} AS spans").hint(
            _MERGE_JOIN_HINT
        )
        return texts.join(merged_df, "text_id", "left").withColumn(
            "spans", F.coalesce("spans", F.array())
        )

    def _repeats(
        self,
        texts: DataFrame,
        anchor_lengths: Sequence[int],
        output_staging: StagingArea,
    ) -> DataFrame:
        """Return the sorted byte ``ranges`` covered by repeated windows for each ``text_id`` that has repeats."""
        anchor_length, *next_lengths = anchor_lengths
        digest = F.unhex(F.sha2("content", 256)).alias("digest")
        with StagingArea(texts.sparkSession) as staging:
            occurrences_df = staging.store(
                self._pieces(texts, anchor_length, bool(next_lengths), staging).select(
                    "*", digest
                )
            )
            pieces_df = staging.store(
                occurrences_df.groupBy("home", "crowded", "digest", "content")
                .agg(F.sum("copies").alias("copies"), F.count("*").alias("count"))
                .withColumn("text_id", F.monotonically_increasing_id())
            )
            sizes = dict(
                pieces_df.groupBy("crowded").agg(F.sum(F.length("content"))).collect()
            )
            repeats_df = self._sort_shards(
                pieces_df.filter("NOT crowded"), sizes.get(False, 0)
            )
            if True in sizes:
                repeats_df = repeats_df.unionByName(
                    self._repeats(
                        pieces_df.filter("crowded").select(*texts.columns),
                        next_lengths,
                        staging,
                    )
                )
            digest_ranges_df = staging.store(
                repeats_df.join(pieces_df.select("text_id", "digest"), "text_id").drop(
                    "text_id"
                )
            )
            positions_df = occurrences_df.select("text_id", "start", "digest")
            shifted_ranges_sql = "transform(ranges, range -> named_struct('start', start + range.start, 'stop', start + range.stop))"
            return output_staging.store(
                salted_join(
                    positions_df,
                    digest_ranges_df,
                    ["digest"],
                    ["text_id", "start"],
                    "inner",
                    pieces_df,
                )
                .groupBy("text_id")
                .agg(
                    F.sort_array(
                        F.flatten(F.collect_list(F.expr(shifted_ranges_sql)))
                    ).alias("ranges")
                )
            )

    def _pieces(
        self,
        texts: DataFrame,
        anchor_length: int,
        can_defer: bool,
        output_staging: StagingArea,
    ) -> DataFrame:
        """Extract the pieces whose anchors occur more than once, with their offsets and partition keys (``home``)."""
        with StagingArea(texts.sparkSession) as staging:
            segments_df = staging.store(
                texts.mapInArrow(
                    partial(
                        _split_into_segments,
                        length=self.length,
                        anchor_length=anchor_length,
                    ),
                    "text_id LONG, start LONG, windows LONG, anchor LONG, occurrences LONG",
                )
            )
            partition_key = F.min(
                F.xxhash64("text_id", F.expr(f"start DIV {_PARTITION_BYTES}"))
            )
            anchors_df = staging.store(
                segments_df.groupBy("anchor")
                .agg(
                    partition_key.alias("home"),
                    F.count("*").alias("count"),
                    F.sum("occurrences").alias("occurrences"),
                )
                .filter("occurrences > 1")
            )
            is_hot_sql = f"{can_defer} AND count > {self.crowd}"
            partition_keys_df = anchors_df.selectExpr(
                "anchor",
                f"IF({is_hot_sql}, anchor, home) AS home",
                f"{is_hot_sql} AS crowded",
            )
            assignments_df = output_staging.store(
                salted_join(
                    segments_df,
                    partition_keys_df,
                    ["anchor"],
                    ["text_id", "start"],
                    "inner",
                    anchors_df,
                )
                .groupBy("text_id")
                .agg(
                    F.sort_array(
                        F.collect_list(F.struct("start", "windows", "home", "crowded"))
                    ).alias("stretches")
                )
            )
        return texts.join(assignments_df.hint(_MERGE_JOIN_HINT), "text_id").mapInArrow(
            partial(
                _merge_segments, length=self.length, margin=self.length - anchor_length
            ),
            "text_id LONG, copies LONG, start LONG, home LONG, crowded BOOLEAN, content BINARY",
        )

    def _sort_shards(self, pieces_df: DataFrame, total_bytes: int) -> DataFrame:
        """Find repeats in each shard. A task sorts its shards sequentially, so it needs spill space for only one."""

        def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _find_shard_repeats(batches, self.length, self.block)

        shard = F.pmod("home", F.lit(total_bytes // self.shard_bytes + 1)).alias(
            "shard"
        )
        by_shard = pieces_df.select(shard, "text_id", "copies", "content").groupBy(
            "shard"
        )
        return by_shard.applyInArrow(
            find_repeats, "text_id LONG, ranges ARRAY<STRUCT<start: LONG, stop: LONG>>"
        )


def _remove_spans(whole_characters: bool) -> Column:
    """Concatenate the bytes of ``content`` outside its ``spans`` into one string."""
    start, stop = "start", "stop"
    if whole_characters:
        is_char_boundary = (
            "place -> substring(content, place + 1, 1) NOT BETWEEN X'80' AND X'BF'"
        )
        start = f"filter(sequence(start, start + 3), {is_char_boundary})[0]"
        stop = f"filter(sequence(stop, stop - 3), {is_char_boundary})[0]"
    substring_sql = f"string(substring(content, {start} + 1, {stop} - {start}))"
    bounds_sql = "array_prepend(spans.stop, 0L), array_append(spans.start, bigint(length(content)))"
    return F.expr(
        f"array_join(zip_with({bounds_sql}, (start, stop) -> {substring_sql}), '')"
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive windows with the same anchor into segments, and count the anchor's occurrences in each.

    In periodic text an anchor can repeat indefinitely, so segments are also split about every ``length`` windows.
    """
    select_anchors = _AnchorSelector(length, anchor_length)
    for batch in batches:
        data, offsets = ragged.flatten_bytes(batch["content"])
        text_ids = batch["text_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        for base in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
            positions, hashes = select_anchors(
                data[base : base + _WINDOWS_PER_STEP + length - 1]
            )
            is_boundary = np.append(True, positions[1:] != positions[:-1])
            local_offsets = (
                offsets[
                    slice(*offsets.searchsorted([base, base + len(positions) + length]))
                ]
                - base
            )
            text_bounds = np.concatenate((local_offsets, local_offsets - length + 1))
            is_boundary[
                text_bounds[(text_bounds >= 0) & (text_bounds < len(positions))]
            ] = True
            starts = np.flatnonzero(is_boundary)
            window_counts = np.diff(starts, append=len(positions))
            rows = offsets.searchsorted(base + starts, "right") - 1
            in_bounds = base + starts + length <= offsets[rows + 1]
            if not in_bounds.any():
                continue
            starts = starts[in_bounds]
            window_counts = window_counts[in_bounds]
            rows = rows[in_bounds]
            anchors = hashes[positions[starts]]
            starts = base + starts - offsets[rows]
            first_idx, _ = _find_run_bounds(
                ~np.diff([anchors, rows, starts // length]).any(axis=0)
            )
            rows = rows[first_idx]
            yield pa.record_batch(
                {
                    "text_id": text_ids[rows],
                    "start": starts[first_idx],
                    "windows": np.add.reduceat(window_counts, first_idx),
                    "anchor": anchors[first_idx],
                    "occurrences": np.diff(first_idx, append=len(starts))
                    * copies[rows],
                }
            )


class _AnchorSelector:
    """Selects each window's minimizer: the smallest polynomial hash of its fixed-length substrings, leftmost on ties."""

    def __init__(self, length: int, anchor_length: int):
        size = _WINDOWS_PER_STEP + length
        self._anchor_length = anchor_length
        self._choices = length - anchor_length + 1
        self._place_mask = 2 ** size.bit_length() - 1
        self._powers = np.full(size, _HASH_BASE, np.uint64).cumprod().view(np.int64)
        self._inverses = np.append(
            1,
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
            .cumprod()
            .view(np.int64),
        )

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each window's anchor and the hash at each position."""
        prefix_sums = ragged.lengths_to_offsets(data * self._powers[: len(data)])
        hashes = (
            prefix_sums[self._anchor_length :] - prefix_sums[: -self._anchor_length]
        )
        hashes *= self._inverses[: len(hashes)]
        minima = hashes & ~self._place_mask | np.arange(len(hashes))
        width = 1
        while step := min(width, self._choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & self._place_mask, hashes


def _merge_segments(
    batches: Iterator[pa.RecordBatch], length: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent segments that share a partition key, or have hot anchors, into pieces and extract their bytes.

    Windows within ``margin`` of either end of a hot run extend past the shared passage. Those ends are split
    off, and the interior is split at landmark anchors, so that every occurrence yields identical pieces.
    """
    for batch in batches:
        data, offsets = ragged.flatten_bytes(batch["content"])
        rows = batch["stretches"].value_parent_indices().to_numpy()
        fields = batch["stretches"].flatten().flatten()
        text_starts, window_counts, partition_keys, is_hot = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        starts = offsets[rows] + text_starts
        stops = starts + window_counts
        continues_run = (
            (rows[1:] == rows[:-1])
            & (starts[1:] == stops[:-1])
            & (is_hot[1:] == is_hot[:-1])
        )
        first_idx, last_idx = _find_run_bounds(continues_run)
        run_starts, run_stops = (
            np.repeat(edges, last_idx - first_idx + 1)
            for edges in (starts[first_idx], stops[last_idx])
        )
        is_interior = (starts >= run_starts + margin) & (stops <= run_stops - margin)
        is_landmark = (partition_keys % _LANDMARK_SPACING == 0) | (
            partition_keys == np.roll(partition_keys, 1)
        )
        merge_keys = np.where(
            is_hot, np.where(is_interior, is_landmark.cumsum(), -1), partition_keys
        )
        first_idx, last_idx = _find_run_bounds(
            continues_run & (merge_keys[1:] == merge_keys[:-1])
        )
        bounds = zip(
            starts[first_idx].tolist(), (stops[last_idx] + length - 1).tolist()
        )
        yield pa.record_batch(
            {
                "text_id": batch["text_id"].take(rows[first_idx]),
                "copies": batch["copies"].take(rows[first_idx]),
                "start": text_starts[first_idx],
                "home": partition_keys[first_idx],
                "crowded": is_hot[first_idx],
                "content": pa.array(
                    [data[start:stop].tobytes() for start, stop in bounds], pa.binary()
                ),
            }
        )


def _find_run_bounds(continues_run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last index. ``continues_run[i]`` is true if ``i`` and ``i + 1`` share a run."""
    breaks = np.flatnonzero(~continues_run)
    return np.append(0, breaks + 1), np.append(breaks, len(continues_run))


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], length: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of all pieces in a shard and yield the ranges covered by each piece's repeated windows."""
    text, pieces = _spool_shard(batches, block_size)
    is_repeat = spill.spillable_zeros(len(text), bool, block_size)
    last_position = 0
    for positions, lcp in sort_suffixes(text, _FIRST_BYTE + 256, length, block_size):
        matches = np.flatnonzero(lcp == length)
        is_repeat[positions[matches]] = is_repeat[
            np.append(last_position, positions)[matches]
        ] = True
        last_position = positions[-1]
    pieces_per_batch = max(block_size // 16, 1)
    for batch_start in range(0, len(pieces), pieces_per_batch):
        ranges_by_id = {}
        for text_id, copies, start, size in pieces[
            batch_start : batch_start + pieces_per_batch
        ].tolist():
            repeat_mask = is_repeat[start : start + size - length + 1] | (copies > 1)
            run_bounds = np.flatnonzero(
                np.diff(repeat_mask, prepend=False, append=False)
            ).reshape(-1, 2)
            if len(run_bounds):
                ranges_by_id[text_id] = [
                    {"start": low, "stop": high + length - 1}
                    for low, high in run_bounds.tolist()
                ]
        if ranges_by_id:
            yield pa.record_batch(
                {"text_id": list(ranges_by_id), "ranges": list(ranges_by_id.values())}
            )


def _spool_shard(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the pieces into one symbol array and return it with an (id, copies, start, size) row per piece."""
    symbols = spill.Spool(np.uint16, block_size)
    pieces = spill.Spool(np.int64, block_size)
    n_written = 0
    for batch in batches:
        data, offsets = ragged.flatten_bytes(batch["content"])
        symbols.append(
            np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _PIECE_END)
        )
        starts = n_written + offsets[:-1] + np.arange(len(batch))
        pieces.append(
            np.column_stack(
                (batch["text_id"], batch["copies"], starts, np.diff(offsets))
            )
        )
        n_written += len(data) + len(batch)
    symbols.append(np.zeros(1))
    return symbols.finish(), pieces.finish().reshape(-1, 4)
