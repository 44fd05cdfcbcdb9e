"""Byte-level BPE tokenization of whole documents using a public rank file."""

from __future__ import annotations

import base64
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from yardline.llm import ragged
from yardline.llm.corpus import BATCH_BYTES, apply_text_udf

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairEncoder:
    """A tiktoken-compatible encoder that encodes each distinct word only once per block of texts.

    Every document ends with ``end_id``, the first id after the vocabulary, so null or empty text yields one token.
    """

    def __init__(self, rank_file: str):
        self._rank_lines = Path(rank_file).read_bytes()
        self.end_id = max(self._ranks().values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def ids(self) -> Column:
        """Return the token ids of ``text``, packed into a binary value as little-endian ``dtype`` integers."""
        return apply_text_udf(self._encode, "BINARY", block_bytes=BATCH_BYTES)

    def count(self) -> Column:
        """Return the token count of ``text``, including ``end_id``."""
        return apply_text_udf(self._count, "LONG", block_bytes=BATCH_BYTES)

    def spell(self, words: pa.Array) -> pa.Array:
        """Encode each word with a leading space, without appending ``end_id``."""
        data, offsets = ragged.flatten_bytes(words)
        prefixed = ragged.binary_array(
            np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))
        )
        encoded = self._word_ids(prefixed)
        return ragged.concatenate(encoded.distinct.take(encoded.codes), encoded.offsets)

    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_lines.splitlines())
        }

    @cached_property
    def _tables(self) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
        """The encoding, each token's byte length, and a mask of byte pairs that can end a whitespace character."""
        ranks = self._ranks()
        token_lengths = np.zeros(self.end_id, np.int32)
        token_lengths[list(ranks.values())] = [len(token) for token in ranks]
        is_whitespace_end = np.zeros((256, 256), bool)
        for *prefix, last_byte in (
            character.encode()
            for character in map(chr, range(0x3001))
            if character.isspace()
        ):
            is_whitespace_end[prefix[-1] if prefix else slice(None), last_byte] = True
        encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding, token_lengths, is_whitespace_end

    def _count(self, texts: pa.Array) -> np.ndarray:
        words = self._word_ids(texts)
        token_counts = (
            np.diff(ragged.flatten_bytes(words.distinct)[1]) // self.dtype.itemsize
        )
        return ragged.segment_sums(token_counts[words.codes], words.offsets) + 1

    def _encode(self, texts: pa.Array) -> pa.Array:
        words = self._word_ids(texts)
        lookup = pa.concat_arrays(
            [words.distinct, pa.array([np.array(self.end_id, self.dtype).tobytes()])]
        )
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        return ragged.concatenate(
            lookup.take(codes), words.offsets + np.arange(len(words.offsets))
        )

    def _word_ids(self, texts: pa.Array) -> ragged.TokenizedTexts:
        """Split texts into words and replace each distinct word with its token ids.

        No token spans a non-whitespace character and a following space, so texts can be split there. Words
        that form the same boundary can be concatenated, which allows encoding nearly all of them in one call.
        """
        encoding, token_lengths, is_whitespace_end = self._tables

        def follows_non_whitespace(
            data: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            return ~is_whitespace_end[
                data.take(positions - 2, mode="clip"), data[positions - 1]
            ]

        def encode(content: bytes) -> np.ndarray:
            return encoding.encode_to_numpy(
                content.decode(), disallowed_special=()
            ).astype(self.dtype)

        data, offsets = ragged.flatten_bytes(texts)
        space_positions = np.flatnonzero(data == ord(" "))
        words = ragged.split_words_at(
            data,
            offsets,
            space_positions[follows_non_whitespace(data, space_positions)],
        )
        data, offsets = ragged.flatten_bytes(words.distinct)
        can_batch = (data[offsets[:-1]] == ord(" ")) & follows_non_whitespace(
            data, offsets[1:]
        )
        batch_data, batch_offsets = ragged.flatten_bytes(
            words.distinct.filter(can_batch)
        )
        ids = encode(batch_data.tobytes())
        batched_ids = ragged.binary_array(
            ids,
            ragged.lengths_to_offsets(token_lengths[ids]).searchsorted(batch_offsets),
        )
        unbatched_ids = pa.array(
            [
                encode(word).tobytes()
                for word in words.distinct.filter(~can_batch).to_pylist()
            ],
            pa.binary(),
        )
        indices = (
            np.where(
                can_batch, can_batch.cumsum(), len(batched_ids) + (~can_batch).cumsum()
            )
            - 1
        ).astype(np.int32)
        return ragged.TokenizedTexts(
            pa.concat_arrays([batched_ids, unbatched_ids]),
            indices[words.codes],
            words.offsets,
        )
