"""Arrays and a priority queue that spill to the executor's local disk when they exceed their memory budget.

All budgets derive from ``block``, the number of elements processed at a time. Spill files are anonymous
and scoped to one task attempt, so they are deleted when it ends and a retry starts from a clean state.
"""

from __future__ import annotations

import os
import tempfile
from typing import BinaryIO

import numpy as np

NO_PRIORITY = np.iinfo(np.int64).max

_BYTES_PER_BLOCK_ELEMENT = 256
_MAX_DISK_RUNS = 64


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def spillable_zeros(length: int, dtype: type | np.dtype, block: int) -> np.ndarray:
    """Return a writable array of zeros, memory-mapped from a spill file if it exceeds the memory budget."""
    if length * np.dtype(dtype).itemsize <= block * _BYTES_PER_BLOCK_ELEMENT:
        return np.zeros(length, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class Spool:
    """An append-only flat array that can spill to disk and is read after writing finishes."""

    def __init__(self, dtype: type | np.dtype, block: int):
        self._dtype = dtype
        self._room = block * _BYTES_PER_BLOCK_ELEMENT
        self._parts: list[np.ndarray] = []
        self._file: BinaryIO | None = None

    def append(self, values: np.ndarray) -> None:
        """Append values, spilling to disk once the memory budget is exceeded."""
        self._parts.append(np.ascontiguousarray(values, self._dtype).ravel())
        self._room -= self._parts[-1].nbytes
        if self._room < 0:
            self._file = self._file or _create_spill_file()
            self._file.writelines(part.data for part in self._parts)
            self._parts.clear()

    def finish(self) -> np.ndarray:
        """Finish writing and return all appended values as one array."""
        if self._file is None:
            parts, self._parts = self._parts, []
            return np.concatenate([np.empty(0, self._dtype), *parts])
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class DiskPriorityQueue:
    """A priority queue of (priority, payload) pairs of 64-bit integers with distinct priorities.

    Pairs are stored as sorted runs. New runs are buffered in memory until they exceed a size or count
    limit, and small spill files are merged, so a pop never has to scan more than a few dozen runs.
    """

    def __init__(self, block: int):
        self._block = block
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []

    def __bool__(self) -> bool:
        return bool(self._in_memory or self._on_disk)

    def least(self) -> int:
        """Return the minimum priority, or ``NO_PRIORITY`` if the queue is empty."""
        return min(
            (int(run[0, 0]) for run in self._on_disk + self._in_memory),
            default=NO_PRIORITY,
        )

    def push(self, run: np.ndarray) -> None:
        """Add a run of pairs, which must already be sorted by priority."""
        if not len(run):
            return
        self._in_memory.append(run)
        buffered_bytes = sum(
            (run if run.base is None else run.base).nbytes for run in self._in_memory
        )
        if (
            buffered_bytes > self._block * _BYTES_PER_BLOCK_ELEMENT
            or len(self._in_memory) > _MAX_DISK_RUNS
        ):
            self._on_disk.append(self._merge_to_disk(self._in_memory))
            self._in_memory = []
        if len(self._on_disk) > _MAX_DISK_RUNS:
            self._on_disk.sort(key=len, reverse=True)
            self._on_disk[_MAX_DISK_RUNS // 2 :] = [
                self._merge_to_disk(self._on_disk[_MAX_DISK_RUNS // 2 :])
            ]

    def pop(self, count: int) -> np.ndarray:
        """Remove and return approximately ``count`` pairs with the smallest priorities, in ascending order."""
        return self._take_least(count, self._on_disk, self._in_memory)

    @staticmethod
    def _take_least(count: int, *tiers: list[np.ndarray]) -> np.ndarray:
        runs = [run for tier in tiers for run in tier]
        stride = max(count // (2 * len(runs)), 1)
        samples = np.sort(
            np.concatenate([run[stride - 1 : count : stride, 0] for run in runs])
        )
        threshold_rank = count // stride
        threshold = (
            samples[threshold_rank - 1]
            if len(samples) >= threshold_rank
            else NO_PRIORITY
        )
        heads = []
        for tier in tiers:
            split_indices = [run[:, 0].searchsorted(threshold, "right") for run in tier]
            heads += [run[:index] for run, index in zip(tier, split_indices)]
            tier[:] = [
                run[index:]
                for run, index in zip(tier, split_indices)
                if index < len(run)
            ]
        pairs = np.concatenate(heads)
        return pairs.take(pairs[:, 0].argsort(kind="stable"), axis=0)

    def _merge_to_disk(self, runs: list[np.ndarray]) -> np.ndarray:
        with _create_spill_file() as file:
            while runs:
                file.write(self._take_least(self._block, runs).data)
            file.flush()
            return np.asarray(np.memmap(file, np.int64, "r")).reshape(-1, 2)
