"""Per-document word, line and character counts used as inputs to quality rules."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from yardline.llm import ragged
from yardline.llm.corpus import apply_text_udf

REPEAT_WINDOW_WORDS = 5

# Maps each character count column to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SHORT_WORD_BYTES = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNT_COLUMNS``, which are all 0 for a null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_stutters`` counts
    words equal to the previous word. ``n_repeat_words`` counts words covered by a 5-gram that occurs more
    than once in the text. Blank lines are ignored, and ``n_dup_lines`` counts duplicates of an earlier line.
    """
    counts = apply_text_udf(
        _count, ", ".join(f"{name} LONG" for name in COUNT_COLUMNS), block_bytes=2**18
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = ragged.flatten_bytes(texts)
    words = ragged.split_words(texts)
    row_indices = ragged.parent_indices(words.offsets)
    doc_word_keys = row_indices * len(words.distinct) + words.codes
    is_short = np.diff(ragged.flatten_bytes(words.distinct)[1]) <= _SHORT_WORD_BYTES
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": ragged.segment_sums(
            ~ragged.is_any_of(data, ragged.WHITESPACE + _CONTINUATION_BYTES), offsets
        ),
        "n_short_words": ragged.segment_sums(is_short[words.codes], words.offsets),
        "n_stutters": ragged.segment_sums(
            np.diff(doc_word_keys, prepend=-1) == 0, words.offsets
        ),
        "n_repeat_words": ragged.segment_sums(
            _in_repeated_window(doc_word_keys, row_indices), words.offsets
        ),
        **_count_lines(texts),
        **{
            name: ragged.segment_sums(
                ragged.is_any_of(data, characters.encode()), offsets
            )
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }


def _in_repeated_window(
    doc_word_keys: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    N-grams are extended one word at a time, pruning those that no longer repeat within their text.
    """
    word_ids = pd.factorize(doc_word_keys)[0]
    starts = np.arange(len(word_ids))
    ngram_ids = word_ids
    for offset in range(1, REPEAT_WINDOW_WORDS):
        is_candidate = (np.bincount(ngram_ids)[ngram_ids] > 1) & (
            starts + offset < len(word_ids)
        )
        is_candidate[is_candidate] = (
            row_indices[starts[is_candidate] + offset]
            == row_indices[starts[is_candidate]]
        )
        starts = starts[is_candidate]
        ngram_ids = pd.factorize(
            ngram_ids[is_candidate] * len(word_ids) + word_ids[starts + offset]
        )[0]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    return is_covered


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = ragged.split_words(texts, separators=b"\n")
    data, offsets = ragged.flatten_bytes(lines.distinct)
    has_word = (
        ragged.segment_sums(~ragged.is_any_of(data, ragged.WHITESPACE), offsets) > 0
    )[lines.codes]
    is_duplicate = pd.Index(
        ragged.parent_indices(lines.offsets) * len(lines.distinct) + lines.codes
    ).duplicated()
    return {
        "n_lines": ragged.segment_sums(has_word, lines.offsets),
        "n_dup_lines": ragged.segment_sums(has_word & is_duplicate, lines.offsets),
    }
