"""Ragged array utilities: store text batches as flat NumPy arrays with offsets to avoid per-word loops."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets, without copying."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concatenate(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, byte_offsets = flatten_bytes(values)
    return binary_array(data, byte_offsets[offsets])


def is_any_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``byte_set``."""
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and return the texts as a binary array."""
    data, offsets = flatten_bytes(texts)
    return binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)


def word_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    separators: bytes = WHITESPACE,
    marks: bytes = b"",
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of separator-delimited words. Each byte in ``marks`` is its own word."""
    in_word = ~is_any_of(data, separators)
    is_delimiter = is_any_of(data, separators + marks)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_delimiter[:-1] | is_delimiter[1:]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, marks: bytes = b""
) -> TokenizedTexts:
    """Tokenize the texts into the words found by ``word_spans``."""
    data, offsets = flatten_bytes(texts)
    starts, stops = word_spans(data, offsets, separators, marks)
    words = binary_array(
        data[~is_any_of(data, separators)], lengths_to_offsets(stops - starts)
    )
    return _dictionary_encode(words, np.searchsorted(starts, offsets))


def split_words_at(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> TokenizedTexts:
    """Split the texts before each position in ``split_points``, preserving all bytes."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        binary_array(data, bounds), np.searchsorted(bounds, offsets)
    )


def bounded_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return balanced slices of up to about ``target_bytes`` bytes. Texts are never split, even if longer."""
    return even_slices(flatten_bytes(texts)[1], target_bytes)


def even_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return balanced slices of up to about ``target_size`` elements. Lists are never split, even if longer."""
    targets = np.linspace(
        0, offsets[-1], int(offsets[-1] / target_size + 0.9), endpoint=False
    )
    bounds = np.unique(
        [0, *np.searchsorted(offsets, targets), len(offsets) - 1]
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise(bounds))


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
