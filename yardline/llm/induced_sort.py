"""External-memory induced sorting of suffixes, with longest common prefix (LCP) lengths.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *L-type* if it is greater than the next one in the text and *S-type* otherwise; an *LMS*
(leftmost S-type) suffix is an S-type suffix right after an L-type one. Given the sorted LMS suffixes, an
ascending scan induces the order of all L-type suffixes, from which a descending scan induces the S-type
ones. LMS suffixes are sorted by ranking the LMS substrings and recursing on the reduced text of ranks.

Each scan is driven by a disk-backed priority queue of (bucket, insertion order, position, LCP)
tuples, and processes one block of them per step. All text-sized arrays are memory-mapped
spill files, so allocated memory depends on the block size rather than the text length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from yardline.llm import ragged
from yardline.llm.spill import NO_PRIORITY, DiskPriorityQueue, Spool, spillable_zeros

DEFAULT_BLOCK_SIZE = 2**16

_MAX_COMPARISON_WIDTH = 64
# A step that covers much of the text induces mostly into its own block, which is slower than using the queue.
_STEPS_PER_SCAN, _SMALLEST_STEP = 64, 2048


class SuffixBlock(NamedTuple):
    """A block of sorted suffixes. ``shared`` holds each suffix's LCP length with its predecessor."""

    positions: np.ndarray
    shared: np.ndarray


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, limit: int, block: int = DEFAULT_BLOCK_SIZE
) -> Iterator[SuffixBlock]:
    """Yield all suffixes except the sentinel in descending order, with LCP lengths capped at ``limit``.

    ``text`` must hold unsigned symbols below ``alphabet_size`` and end with a unique 0 sentinel.
    """
    lms_positions = _find_lms_positions(text, block)
    seeds: Iterable[SuffixBlock] = [
        SuffixBlock(np.array([len(text) - 1]), np.zeros(1, np.int64))
    ]
    if len(lms_positions) > 1:
        ranks, rank_count = _rank_lms_substrings(text, lms_positions, block)
        if rank_count == len(ranks):
            sorted_blocks = _sort_by_unique_rank(ranks, block)
        else:
            # Each rank represents at least two symbols, so the LCP limit can be halved.
            sorted_blocks = _reverse_suffix_order(
                sort_suffixes(ranks, rank_count, (limit + 1) // 2, block), limit, block
            )
        seeds = chain(
            seeds, _to_lms_suffixes(sorted_blocks, text, lms_positions, limit)
        )
    ascending_scan = _InductionPass(
        text, alphabet_size, limit, block, descending=False
    ).run(seeds)
    l_suffixes = (
        SuffixBlock(positions[is_induced], lcp[is_induced])
        for (positions, lcp), is_induced in ascending_scan
    )
    for suffixes, _ in _InductionPass(
        text, alphabet_size, limit, block, descending=True
    ).run(_reverse_suffix_order(l_suffixes, limit, block)):
        yield suffixes


class _InductionPass:
    """One induced-sorting pass, in which a dequeued suffix enqueues the suffix starting one symbol earlier.

    A symbol's induced suffixes are queued in bucket ``2 * symbol`` and its seeds in bucket ``2 * symbol + 1``.
    """

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        limit: int,
        block: int,
        descending: bool,
    ):
        self._text = text
        self._alphabet = alphabet_size
        self._limit = limit
        self._block = block
        self._descending = descending
        self._arrival_bits = len(text).bit_length()
        self._shared_bits = limit.bit_length()
        if (
            self._arrival_bits
            + max((2 * alphabet_size).bit_length(), self._shared_bits)
            > 62
        ):
            raise ValueError(
                "The shard is too large for 64-bit suffix tuples; use smaller shards."
            )
        self._queue = DiskPriorityQueue(block)
        self._arrivals = 0
        self._minima = _RunningMinima(alphabet_size, limit, block)
        self._last_bucket, self._last_position = -2, 0

    def run(
        self, seeds: Iterable[SuffixBlock]
    ) -> Iterator[tuple[SuffixBlock, np.ndarray]]:
        """Yield blocks of seed and induced suffixes in scan order, each with a mask marking the induced ones."""
        for positions, lcp in seeds:
            symbols = self._symbols(positions)
            order = symbols.argsort(kind="stable")
            self._push(
                2 * symbols[order].astype(np.int64) + 1, positions[order], lcp[order]
            )
        while self._queue:
            yield self._step()

    def _step(self) -> tuple[SuffixBlock, np.ndarray]:
        tuples = self._queue.pop(
            min(self._block, max(len(self._text) // _STEPS_PER_SCAN, _SMALLEST_STEP))
        )
        popped_count = len(tuples)
        buckets, positions, targets, sources = self._close(tuples)
        lcp = np.zeros(len(buckets), np.int64)
        lcp[:popped_count] = tuples[:, 1] & (2**self._shared_bits - 1)
        is_new, has_induced = np.zeros((2, len(buckets)), bool)
        if len(buckets) > popped_count:
            order = self._settle(tuples, buckets, targets, sources)
            is_new = order >= popped_count
            has_induced[sources[order[is_new]]] = True
            buckets, positions, targets, lcp, has_induced = (
                column[order]
                for column in (buckets, positions, targets, lcp, has_induced)
            )
        self._mend_shared(buckets, positions, lcp, is_new)
        self._induce(positions, targets, lcp, has_induced)
        return SuffixBlock(positions, lcp), buckets & 1 == 0

    def _close(self, tuples: np.ndarray) -> list[np.ndarray]:
        """Extend a popped block with induced suffixes that sort before the rest of the queue, memory permitting.

        Returns each suffix's bucket, position, target bucket to induce into, and source index.
        """
        next_bucket = self._queue.least() >> self._arrival_bits
        buckets = tuples[:, 0] >> self._arrival_bits
        positions = tuples[:, 1] >> self._shared_bits
        targets = self._targets(buckets, positions)
        batches = [(buckets, positions, targets, np.arange(len(tuples)))]
        frontier = np.flatnonzero(targets < next_bucket)
        total = len(tuples)
        depth = 1
        while len(frontier) and total < len(tuples) + 3 * self._block:
            # Advance all active chains by a growing number of steps, since repetitive text produces long chains.
            chains = positions[frontier, None] - np.arange(1, depth + 1)
            frontier_indices = total - len(positions) + frontier
            buckets = 2 * self._symbols(chains).astype(np.int64)
            targets = self._targets(buckets, chains)
            precedes_queue = np.logical_and.accumulate(targets < next_bucket, axis=1)
            reached = np.column_stack(
                (np.ones(len(frontier), bool), precedes_queue[:, :-1])
            )
            positions = chains[reached]
            offsets = ragged.lengths_to_offsets(reached.sum(axis=1))
            sources = np.arange(total, total + len(positions)) - 1
            sources[offsets[:-1]] = frontier_indices
            batches.append((buckets[reached], positions, targets[reached], sources))
            frontier = offsets[1:][precedes_queue[:, -1]] - 1
            total = total + len(positions)
            depth = min(8 * depth, self._block // max(len(frontier), 1) + 1)
        return [np.concatenate(column) for column in zip(*batches)]

    def _settle(
        self,
        tuples: np.ndarray,
        buckets: np.ndarray,
        targets: np.ndarray,
        sources: np.ndarray,
    ) -> np.ndarray:
        """Return the finalized prefix of an extended block's sort order and requeue the popped tuples after it."""
        popped_count = len(tuples)
        insertion_order = np.concatenate(
            (np.arange(popped_count), _order_by_sources(buckets, sources, popped_count))
        )
        order = insertion_order[buckets[insertion_order].argsort(kind="stable")]
        is_unexpanded = targets < self._queue.least() >> self._arrival_bits
        is_unexpanded[sources[popped_count:]] = False
        if is_unexpanded.any():
            order, deferred = np.split(order, [is_unexpanded[order].argmax() + 1])
            self._queue.push(tuples[deferred[deferred < popped_count]])
        return order

    def _mend_shared(
        self,
        buckets: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray,
        is_new: np.ndarray,
    ) -> None:
        """Fill in missing LCP lengths in place, at bucket boundaries and for suffixes that bypassed the queue."""
        previous_buckets = _shift_right(buckets, self._last_bucket)
        same_symbol = buckets >> 1 == previous_buckets >> 1
        lcp *= same_symbol
        missing = np.flatnonzero(same_symbol & (is_new | (buckets != previous_buckets)))
        previous_positions = np.where(
            missing > 0, positions[missing - 1], self._last_position
        )
        lcp[missing] = _common_prefix_lengths(
            self._text, previous_positions, positions[missing], 1, self._limit
        )
        self._last_bucket, self._last_position = buckets[-1], positions[-1]

    def _induce(
        self,
        positions: np.ndarray,
        targets: np.ndarray,
        lcp: np.ndarray,
        has_induced: np.ndarray,
    ) -> None:
        """Enqueue induced suffixes. The LCP of adjacent suffixes in a bucket is 1 plus the LCP of their sources."""
        sources = np.flatnonzero(targets != NO_PRIORITY)
        symbols = (targets[sources] >> 1).astype(self._text.dtype)
        order = symbols.argsort(kind="stable")
        sources = sources[order]
        induced_lcp = np.minimum(
            self._minima.since_last_source(lcp, sources, symbols[order]) + 1,
            self._limit,
        )
        is_pending = ~has_induced[sources]
        sources = sources[is_pending]
        self._push(targets[sources], positions[sources] - 1, induced_lcp[is_pending])

    def _push(
        self, buckets: np.ndarray, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        tuples = np.empty((len(buckets), 2), np.int64)
        tuples[:, 0] = buckets << self._arrival_bits | np.arange(
            self._arrivals, self._arrivals + len(buckets)
        )
        tuples[:, 1] = positions << self._shared_bits | lcp
        self._arrivals += len(buckets)
        self._queue.push(tuples)

    def _targets(self, buckets: np.ndarray, positions: np.ndarray) -> np.ndarray:
        targets = 2 * self._symbols(positions - 1).astype(np.int64)
        return np.where((targets >= buckets) & (positions > 0), targets, NO_PRIORITY)

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._text.take(positions, mode="clip")
        return self._alphabet - 1 - symbols if self._descending else symbols


class _RunningMinima:
    """Range minimum queries over a scan's LCP lengths, backed by a monotonic stack bounded by ``limit``."""

    def __init__(self, alphabet_size: int, limit: int, block: int):
        self._after_last_source = spillable_zeros(alphabet_size, np.int64, block)
        self._step_ranks = np.empty(0, np.int64)
        self._step_values = np.empty(0, np.min_scalar_type(limit + 1))
        self._scanned = 0

    def since_last_source(
        self, lcp: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Consume a block and return each source's LCP with the previous source that induced the same symbol."""
        values = np.concatenate(
            (self._step_values, lcp.astype(self._step_values.dtype))
        )
        highs = sources + len(self._step_values)
        lows = _shift_right(highs, 0) + 1
        if len(sources):
            changes = np.flatnonzero(symbols[1:] != symbols[:-1])
            group_starts = np.append(0, changes + 1)
            group_ends = np.append(changes, -1)
            lows[group_starts] = self._step_ranks.searchsorted(
                self._after_last_source[symbols[group_starts]]
            )
            self._after_last_source[symbols[group_ends]] = (
                self._scanned + sources[group_ends] + 1
            )
        ranks = np.concatenate(
            (self._step_ranks, np.arange(self._scanned, self._scanned + len(lcp)))
        )
        reverse_cummin = np.minimum.accumulate(values[::-1])[::-1]
        stack_indices = np.append(
            np.flatnonzero(reverse_cummin[:-1] < reverse_cummin[1:]), -1
        )
        self._step_ranks, self._step_values = (
            ranks[stack_indices],
            values[stack_indices],
        )
        self._scanned += len(lcp)
        return _range_minima(values, lows, highs)


def _range_minima(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(highs - lows + 1)[1].astype(np.int64) - 1
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + lows),
        table.take(row_offsets + highs + 1 - (1 << levels)),
    )


def _order_by_sources(
    buckets: np.ndarray, sources: np.ndarray, popped_count: int
) -> np.ndarray:
    """Sort the suffixes induced within a block by bucket, then by source order, using prefix doubling."""
    roots = sources[popped_count:][sources[popped_count:] < popped_count]
    nodes = np.concatenate((roots, np.arange(popped_count, len(buckets))))
    ancestors = nodes.searchsorted(sources[nodes])
    distinct, ranks = np.unique(
        buckets[nodes] * (popped_count + 1) + np.minimum(nodes, popped_count),
        return_inverse=True,
    )
    while len(distinct) < len(nodes):
        distinct, ranks = np.unique(
            ranks * len(nodes) + ranks[ancestors], return_inverse=True
        )
        ancestors = ancestors[ancestors]
    return popped_count + ranks[len(roots) :].argsort()


def _find_lms_positions(text: np.ndarray, block: int) -> np.ndarray:
    """Return all LMS positions in ascending order, including the sentinel."""
    spool = Spool(np.int64, block)
    changes = np.empty(0, np.int64)
    for start in range(0, len(text) - 1, block):
        chunk = text[start : start + block + 1]
        changes = np.concatenate(
            (changes[-1:], start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1]))
        )
        is_decrease = text[changes] < text[changes - 1]
        spool.append(changes[:-1][is_decrease[:-1] & ~is_decrease[1:]])
    spool.append(np.array([len(text) - 1]))
    return spool.finish()


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, block: int
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct ranks.

    Uses an external merge sort: each section of the text produces a sorted run of its distinct substrings.
    """
    spools = [Spool(dtype, block) for dtype in (np.int64, np.uint8, np.int64)]
    run_offsets = [0]
    bytes_written = 0
    spools[2].append(np.zeros(1))
    section_bounds = np.unique(
        [
            *lms_positions.searchsorted(np.arange(0, len(text), 16 * block)),
            len(lms_positions) - 1,
        ]
    )
    for first, last in pairwise(section_bounds):
        codes, data, offsets = _build_sorted_run(text, lms_positions[first : last + 1])
        for spool, values in zip(
            spools, (run_offsets[-1] + codes, data, bytes_written + offsets[1:])
        ):
            spool.append(values)
        run_offsets.append(run_offsets[-1] + len(offsets) - 1)
        bytes_written += len(data)
    codes, data, offsets = (spool.finish() for spool in spools)

    def read_run(start: int, stop: int) -> Iterator[tuple[bytes, int]]:
        buffer = data.data
        return zip(
            (bytes(buffer[low:high]) for low, high in pairwise(offsets.data[start:])),
            range(start, stop),
        )

    rank_by_code = spillable_zeros(run_offsets[-1], np.int64, block)
    rank = 0
    previous = None
    for substring, code in heapq.merge(
        *starmap(read_run, pairwise(run_offsets)), reverse=True
    ):
        rank += substring != previous
        rank_by_code[code], previous = rank, substring
    ranks = spillable_zeros(len(lms_positions), np.min_scalar_type(rank), block)
    for block_slice in _block_slices(len(codes), block):
        ranks[block_slice] = rank_by_code[codes[block_slice]]
    return ranks, rank + 1


def _build_sorted_run(
    text: np.ndarray, lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the LMS substrings, returning their codes and the sorted dictionary's bytes and offsets.

    A substring that ends at an LMS position is greater than one that continues with an L-type suffix there.
    The symbols are therefore complemented and sorted in descending order, which puts a prefix after its extensions.
    """
    bounds = lms_positions - lms_positions[0]
    symbols = ~np.insert(
        text[lms_positions[0] : lms_positions[-1]], bounds[1:], text[lms_positions[1:]]
    )
    substrings = ragged.binary_array(
        symbols.astype(text.dtype.newbyteorder(">")), bounds + np.arange(len(bounds))
    )
    encoded = substrings.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary, order="descending").to_numpy()
    return order.argsort()[encoded.indices.to_numpy()], *ragged.flatten_bytes(
        encoded.dictionary.take(order)
    )


def _sort_by_unique_rank(ranks: np.ndarray, block: int) -> Iterator[SuffixBlock]:
    """Yield the suffixes of a text of unique ranks in ascending order, excluding the sentinel."""
    order = spillable_zeros(len(ranks), np.int64, block)
    for block_slice in _block_slices(len(ranks), block):
        order[ranks[block_slice]] = np.arange(block_slice.start, block_slice.stop)
    for block_slice in _block_slices(len(ranks) - 1, block):
        yield SuffixBlock(
            order[1:][block_slice],
            np.zeros(block_slice.stop - block_slice.start, np.int64),
        )


def _to_lms_suffixes(
    sorted_blocks: Iterable[SuffixBlock],
    text: np.ndarray,
    lms_positions: np.ndarray,
    limit: int,
) -> Iterator[SuffixBlock]:
    """Map ascending suffixes of the reduced text, and their LCP lengths, back to the original text."""
    last_position = len(text) - 1
    for indices, reduced_lcp in sorted_blocks:
        positions = lms_positions[indices]
        known_lcp = lms_positions[indices + reduced_lcp] - positions
        yield SuffixBlock(
            positions,
            _common_prefix_lengths(
                text,
                _shift_right(positions, last_position),
                positions,
                known_lcp,
                limit,
            ),
        )
        last_position = positions[-1]


def _reverse_suffix_order(
    sorted_blocks: Iterable[SuffixBlock], limit: int, block: int
) -> Iterator[SuffixBlock]:
    """Yield the suffixes in reverse order, realigning each LCP length to the new predecessor."""
    lcp_bits = limit.bit_length()
    spool = Spool(np.int64, block)
    for positions, lcp in sorted_blocks:
        spool.append(positions << lcp_bits | lcp)
    reversed_entries = spool.finish()[::-1]
    carried_lcp = 0
    for block_slice in _block_slices(len(reversed_entries), block):
        lcp_with_next = reversed_entries[block_slice] & (2**lcp_bits - 1)
        yield SuffixBlock(
            reversed_entries[block_slice] >> lcp_bits,
            _shift_right(lcp_with_next, carried_lcp),
        )
        carried_lcp = lcp_with_next[-1]


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray | int,
    limit: np.ndarray | int,
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, starting from ``known_lcp`` and capped at ``limit``."""
    limits = np.broadcast_to(limit, len(left))
    lengths = np.minimum(known_lcp, limits)
    active = np.flatnonzero(lengths < limits)
    width = 1
    while len(active):
        starts = left[active] + lengths[active], right[active] + lengths[active]
        width = min(
            8 * width,
            _MAX_COMPARISON_WIDTH,
            len(text) - max(side.max() for side in starts),
        )
        windows = np.ndarray(
            len(text) - width + 1,
            f"V{width * text.itemsize}",
            text,
            strides=text.strides,
        )
        mismatches = np.not_equal(
            *(windows[side].view(text.dtype) for side in starts)
        ).reshape(-1, width)
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += first_mismatch + is_full_match * width
        active = active[is_full_match]
        active = active[lengths[active] < limits[active]]
    return np.minimum(lengths, limits)


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift values right by one, inserting ``fill_value`` at the start."""
    return np.concatenate(([fill_value], values))[:-1]


def _block_slices(length: int, block: int) -> Iterator[slice]:
    return (
        slice(start, min(start + block, length)) for start in range(0, length, block)
    )
