"""Tokenization for the toxicity model, and lexicon learning from labelled documents."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.llm import ragged
from yardline.llm.corpus import BATCH_BYTES
from yardline.llm.fuzzy_lexicon import Term
from yardline.llm.staging import StagingArea

QUOTE = '"'
_TYPOGRAPHIC_QUOTES = "[\u201c\u201d\u201e\u00ab\u00bb]"
# These always end a word. Other punctuation may replace a letter, as in "st*pid", so it is only trimmed at word edges.
_SEPARATORS = ragged.WHITESPACE + b",.;:?/()[]{}<>=_-"
_EDGE_PUNCTUATION = (
    string.punctuation.replace(QUOTE, "") + "\u2018\u2019\u00a1\u00bf\u2026"
)

_STEM_LENGTH_RANGE = (3, 12)
_MIN_SUFFIXES = 3
# Minimum ratio of a term's frequency in toxic documents to its frequency in clean documents.
_MIN_LIFT = 4

_OCCURRENCE_COLUMNS = ["word", "before", "after", "toxic"]


def tokenize(texts: pa.Array) -> ragged.TokenizedTexts:
    """Split texts into lowercase words with surrounding punctuation trimmed. Each double quote is its own token."""
    normalized = pc.replace_substring_regex(
        texts.cast(pa.string()), _TYPOGRAPHIC_QUOTES, QUOTE
    )
    words = ragged.split_words(normalized, _SEPARATORS, QUOTE.encode())
    return words._replace(
        distinct=pc.utf8_trim(
            pc.utf8_lower(words.distinct.view(pa.string())), _EDGE_PUNCTUATION
        )
    )


def compute_word_support(labelled_docs: DataFrame) -> DataFrame:
    """Compute the ``toxic`` and ``clean`` support of each ``word`` from ``content`` and ``label`` columns.

    Support counts contexts that have neither the previous nor the next word in common. This stops duplicate
    and near-duplicate documents from turning benign words into terms or outweighing terms from other documents.
    """
    occurrences = labelled_docs.select("content", "label").mapInArrow(
        _extract_first_occurrences,
        "word STRING, before STRING, after STRING, toxic BOOLEAN",
    )
    contexts = occurrences.groupBy("word", "toxic", "before").agg(
        F.min(F.xxhash64("word", "after")).alias("after")
    )
    by_word = contexts.drop("before").distinct().groupBy("word")
    return by_word.agg(
        F.expr("count_if(NOT toxic) AS clean"), F.expr("count_if(toxic) AS toxic")
    )


def learn_terms(word_support: DataFrame, max_terms: int) -> dict[Term, float]:
    """Return the words and stems that indicate toxicity, with their log-lift, in descending order of evidence.

    ``word_support`` should be the materialized output of ``compute_word_support``.
    """
    toxic_total, clean_total = word_support.selectExpr(
        "sum(toxic)", "sum(clean)"
    ).first()
    if not toxic_total or not clean_total:
        return {}
    total = toxic_total + clean_total
    log_likelihood_ratio = " + ".join(
        f"IF({name} > 0, {name} * ln({name} / (toxic + clean) / {count / total}D), 0)"
        for name, count in (("toxic", toxic_total), ("clean", clean_total))
    )
    # Correct for multiple comparisons: the evidence threshold grows with the number of words tested.
    candidates = (
        _build_candidate_terms(word_support)
        .selectExpr(
            "*",
            f"{log_likelihood_ratio} AS evidence",
            f"toxic / (clean + 1) * {clean_total / toxic_total}D AS lift",
        )
        .filter(
            f"lift >= {_MIN_LIFT} AND evidence >= {math.log(total) - 2}D AND toxic > 1"
        )
        .orderBy(F.desc("evidence"), F.length("text").desc(), "text", "is_stem")
        .limit(20 * max_terms)
    )
    terms: dict[Term, float] = {}
    for row in candidates.collect():
        term = Term(row["text"], row["is_stem"])
        if len(terms) < max_terms and not any(
            _subsumes(other, term) or _subsumes(term, other) for other in terms
        ):
            terms[term] = math.log(row["lift"])
    return terms


def expand_stems(
    word_support: DataFrame, terms: Mapping[Term, float]
) -> dict[Term, float]:
    """Return recurring toxic words that allow a larger edit distance than their stem, each with the stem's weight.

    Fuzzy matching on a short stem gives too many false positives, but its full words are specific enough.
    """
    stems = [term for term in terms if term.is_stem]
    if not stems:
        return {}
    has_stem = F.exists(
        F.lit([stem.text for stem in stems]),
        lambda stem: F.col("word").startswith(stem),
    )
    expanded_terms = {}
    for (text,) in sorted(
        word_support.filter("toxic > 1").filter(has_stem).select("word").collect()
    ):
        word = Term(text)
        stem = next(stem for stem in stems if _subsumes(stem, word))
        if word not in terms and word.max_edits > stem.max_edits:
            expanded_terms[word] = terms[stem]
    return expanded_terms


def _build_candidate_terms(word_support: DataFrame) -> DataFrame:
    """Return candidate words and stems. A prefix is a stem if toxic documents use it with several suffixes."""
    words_with_letters = word_support.filter(F.col("word").rlike(r"\p{L}"))
    stems = (
        words_with_letters.selectExpr(
            "*", f"explode(sequence{_STEM_LENGTH_RANGE}) AS letters"
        )
        .filter("letters <= length(word)")
        .groupBy(F.expr("left(word, letters) AS text"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.expr("count_if(toxic > 0) AS endings"),
        )
        .filter(f"endings >= {_MIN_SUFFIXES}")
        .selectExpr("text", "true AS is_stem", "toxic", "clean")
    )
    return stems.unionByName(
        words_with_letters.selectExpr(
            "word AS text", "false AS is_stem", "toxic", "clean"
        )
    )


def _subsumes(broader_term: Term, term: Term) -> bool:
    return broader_term.is_stem and term.text.startswith(broader_term.text)


def _extract_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each word in each document, with the previous and next words."""
    for batch in batches:
        for chunk in ragged.bounded_slices(batch["content"], BATCH_BYTES // 2):
            words = tokenize(batch["content"][chunk])
            row_indices = ragged.parent_indices(words.offsets)
            first_positions = np.unique(
                row_indices * len(words.distinct) + words.codes, return_index=True
            )[1]
            is_toxic = (
                batch["label"][chunk].to_numpy()[row_indices[first_positions]] > 0
            )
            word_columns = (
                _words_at(words, row_indices[first_positions], first_positions + offset)
                for offset in (0, -1, 1)
            )
            yield pa.record_batch([*word_columns, is_toxic], _OCCURRENCE_COLUMNS)


def _words_at(
    words: ragged.TokenizedTexts, row_indices: np.ndarray, positions: np.ndarray
) -> pa.Array:
    """Return the word at each position, or the empty string if the position is out of bounds for its row."""
    in_bounds = (words.offsets[row_indices] <= positions) & (
        positions < words.offsets[row_indices + 1]
    )
    return pc.if_else(
        in_bounds, words.distinct.take(words.codes.take(positions, mode="clip")), ""
    )
