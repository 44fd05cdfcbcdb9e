"""Compact binary serialization of non-negative integer arrays, to avoid shuffling one row per word."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import zstandard

_CONTINUATION_BIT = 128


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Encode arrays as base-128 varints, compressing each byte plane separately because its bytes are similar."""
    frames = [
        zstandard.compress(plane.tobytes(), 1)
        for array in arrays
        for plane in _encode_varints(array)
    ]
    return b"".join(len(frame).to_bytes(4) + frame for frame in frames)


def deserialize_arrays(parcel: bytes) -> list[np.ndarray]:
    """Decode the output of ``serialize_arrays`` into int64 arrays."""
    stream, arrays = io.BytesIO(parcel), []
    while stream.tell() < len(parcel):
        arrays.append(_decode_varints(stream))
    return arrays


def _encode_varints(values: np.ndarray) -> Iterator[np.ndarray]:
    has_more = values >= _CONTINUATION_BIT
    yield values.astype(np.uint8) | has_more * np.uint8(_CONTINUATION_BIT)
    if has_more.any():
        yield from _encode_varints(values[has_more] >> 7)


def _decode_varints(stream: io.BytesIO) -> np.ndarray:
    plane = np.frombuffer(
        zstandard.decompress(stream.read(int.from_bytes(stream.read(4)))), np.uint8
    )
    values = (plane % _CONTINUATION_BIT).astype(np.int64)
    has_more = plane >= _CONTINUATION_BIT
    if has_more.any():
        values[has_more] |= _decode_varints(stream) << 7
    return values
