"""Toxicity scoring based on fuzzy lexicon matches and their surrounding context.

Each exact or misspelled match is weighted by its context window: down-weighted inside quotation
marks or near a reporting word, and up-weighted near a second-person word. A logistic model converts
the weighted matches to a score. It is initialized from each term's lift and ``CONTEXT_FACTORS``,
and training is regularized toward those values. As a result, a misspelling unseen in the labelled
data still contributes to the score, while one that is an ordinary word does not.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm import ragged
from yardline.llm.corpus import (
    limit_arrow_batch_size,
    apply_text_udf,
    row_key,
    text_bytes,
)
from yardline.llm.exact_dedup import normalized_text, sha256
from yardline.llm.fuzzy_lexicon import MAX_EDITS, NO_TERM, FuzzyLexicon, Term
from yardline.llm.learning import Adam, Parameters
from yardline.llm.staging import StagingArea
from yardline.llm.toxic_terms import (
    QUOTE,
    learn_terms,
    tokenize,
    compute_word_support,
    expand_stems,
)
from yardline.operators.dedup import first_per_key

THRESHOLD = 0.3

# Initial weight multiplier for each context, relative to a match with no context cues.
CONTEXT_FACTORS = {"quoted": 0.15, "reported": 0.3, "addressed": 1.5}
# Cue words for reported speech or word mentions, and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = (
    *("said", "says", "wrote", "called", "quoted", "word", "term", "slur"),
    *("sagte", "schrieb", "nannte", "wort"),
    *("dit", "écrit", "traité", "mot"),
    *("dijo", "escribió", "llamó", "palabra"),
)
ADDRESSING_WORDS = (
    *("you", "your", "you're", "yourself"),
    *("du", "dich", "dein"),
    *("tu", "toi", "vous"),
    *("tú", "eres", "usted"),
)
QUOTE_WINDOW_WORDS = 30
CUE_WINDOW_WORDS = 4

# A term has one spelling variant per edit distance, plus one for digit or symbol obfuscation (counted as one edit).
_OBFUSCATED = MAX_EDITS + 1
_EDITS_PER_SPELLING = np.array([*range(_OBFUSCATED), 1])
_NUM_CONTEXTS = 2 ** len(CONTEXT_FACTORS)
_EDIT_DISCOUNT = 0.9
# Smoothed target for non-toxic labels, so the model does not need several matches to be confident.
_LABEL_NOISE = 0.01
# Standard deviation of the Gaussian prior per parameter group; larger values mean weaker regularization.
_PRIOR_STDDEV = {"bias": 3.0, "weights": 3.0, "context": 0.1}
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based logistic model with a bias and weights for each spelling variant and context.

    The lexicon contains ``terms`` followed by the full words expanded from their stems, which catch misspellings.
    """

    terms: list[Term]
    lexicon: FuzzyLexicon
    parameters: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        known_terms: Mapping[Term, float] | None = None,
        max_rows: int = 30_000,
        max_terms: int = 500,
    ) -> ToxicityModel:
        """Learn up to ``max_terms`` terms and all weights from at most ``max_rows`` distinct labelled texts.

        ``known_terms`` maps additional lowercase terms to their log-odds contributions. Unless both
        classes are present in the labels, nothing is learned and only those terms can flag a document as toxic.
        """
        limit_arrow_batch_size(docs.sparkSession)
        with StagingArea(docs.sparkSession) as staging:
            sample_df = staging.store(
                _sample_distinct_texts(docs, labels, max_rows, staging)
            )
            word_support_df = staging.store(compute_word_support(sample_df))
            terms = {**learn_terms(word_support_df, max_terms), **(known_terms or {})}
            term_weights = terms | expand_stems(word_support_df, terms)
            lexicon = FuzzyLexicon(list(term_weights))
            matches_df = sample_df.mapInArrow(
                partial(_count_matches, lexicon=lexicon),
                "doc_id LONG, spelling LONG, context LONG, count LONG",
            )
            matches = matches_df.toArrow().sort_by(
                [(name, "ascending") for name in matches_df.columns]
            )
            sample_labels = (
                sample_df.select("doc_id", "label").toArrow().sort_by("doc_id")
            )
        parameters = {
            "bias": np.log([_LABEL_NOISE]),
            "weights": np.outer(
                list(term_weights.values()), _EDIT_DISCOUNT**_EDITS_PER_SPELLING
            ).ravel(),
            "context": np.log(list(CONTEXT_FACTORS.values())),
        }
        is_toxic = sample_labels["label"].to_numpy() > 0
        if 0 < is_toxic.sum() < len(is_toxic):
            rows = np.searchsorted(sample_labels["doc_id"], matches["doc_id"])
            _train(
                parameters,
                _MatchCounts(
                    rows, *(column.to_numpy() for column in matches.columns[1:])
                ),
                is_toxic,
            )
        return cls(list(terms), lexicon, parameters)

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null and empty texts are scored as having no matches."""
        return apply_text_udf(self._score, "DOUBLE")

    def predict(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

        The score depends only on the row's full text, so duplicate rows get the same score, and null ids and
        other columns have no effect. A word equidistant from two terms matches the one learned first.
        """
        scored_df = docs.select("doc_id", self.score().alias("score"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns and duplicates."""
        return docs.filter(self.score() < threshold)

    def _score(self, texts: pa.Array) -> np.ndarray:
        return _MatchCounts(*_find_matches(texts, self.lexicon)).chances(
            self.parameters, len(texts)
        )


class _MatchCounts:
    """Sparse match counts. Each (text, spelling variant) *cell* contributes a log-scaled count to the text's logit."""

    def __init__(
        self,
        rows: np.ndarray,
        spellings: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
    ):
        spelling_count = spellings.max(initial=0) + 1
        cells, self._cell_of = np.unique(
            rows * spelling_count + spellings, return_inverse=True
        )
        self._rows, self._spellings = np.divmod(cells, spelling_count)
        self._flags = (contexts[:, None] >> np.arange(len(CONTEXT_FACTORS)) & 1).astype(
            float
        )
        self._counts = counts

    def chances(self, parameters: Parameters, text_count: int) -> np.ndarray:
        """Return the toxicity probability of each text."""
        contributions = parameters["weights"][self._spellings] * np.log2(
            1 + self._weighted(parameters)[1]
        )
        logits = parameters["bias"] + np.bincount(self._rows, contributions, text_count)
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def gradients(self, parameters: Parameters, targets: np.ndarray) -> Parameters:
        """Return the gradients of the summed cross-entropy loss."""
        errors = self.chances(parameters, len(targets)) - targets
        weighted_counts, cell_totals = self._weighted(parameters)
        cell_errors = errors[self._rows]
        cell_grads = (
            cell_errors
            * parameters["weights"][self._spellings]
            / ((1 + cell_totals) * np.log(2))
        )
        return {
            "bias": errors.sum(keepdims=True),
            "weights": np.bincount(
                self._spellings,
                cell_errors * np.log2(1 + cell_totals),
                len(parameters["weights"]),
            ),
            "context": cell_grads[self._cell_of] * weighted_counts @ self._flags,
        }

    def _weighted(self, parameters: Parameters) -> tuple[np.ndarray, np.ndarray]:
        weighted_counts = self._counts * np.exp(self._flags @ parameters["context"])
        return weighted_counts, np.bincount(self._cell_of, weighted_counts)


def _sample_distinct_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, staging: StagingArea
) -> DataFrame:
    """Sample the ``max_rows`` labelled texts with the lowest digests as ``doc_id``, ``content`` and ``label``.

    Texts that differ only in whitespace are deduplicated before sampling and keep their maximum ``toxic`` label,
    so duplicates neither count toward the limit nor add weight. The result has at most one row per id.
    """
    labels_df = labels.selectExpr("doc_id", "int(toxic) AS label").dropna().distinct()
    hashed_df = docs.select(
        "doc_id", row_key().alias("key"), sha256(normalized_text()).alias("digest")
    ).distinct()
    by_digest = hashed_df.join(labels_df, "doc_id").groupBy("digest")
    deduplicated_df = by_digest.agg(
        F.min("key").alias("key"), F.max("label").alias("label")
    )
    sample_df = staging.store(
        deduplicated_df.orderBy("digest").limit(max_rows).select("key", "label")
    )
    texts_df = docs.select(
        "doc_id", text_bytes().alias("content"), row_key().alias("key")
    )
    return first_per_key(
        texts_df.join(F.broadcast(sample_df), "key").drop("key"), ["doc_id"], []
    )


def _train(parameters: Parameters, matches: _MatchCounts, is_toxic: np.ndarray) -> None:
    """Fit MAP estimates in place, with Gaussian priors around the initial values and non-negative match weights."""
    prior_means = {name: values.copy() for name, values in parameters.items()}
    targets = np.where(is_toxic, 1, _LABEL_NOISE)
    optimizer = Adam(parameters, 0.3, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        loss_grads = matches.gradients(parameters, targets)
        prior_grads = {
            name: (parameters[name] - prior_means[name]) / std**2
            for name, std in _PRIOR_STDDEV.items()
        }
        optimizer.step(
            {
                name: loss_grads[name] + prior_grad
                for name, prior_grad in prior_grads.items()
            }
        )
        parameters["weights"].clip(min=0, out=parameters["weights"])


def _count_matches(
    batches: Iterator[pa.RecordBatch], lexicon: FuzzyLexicon
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in ragged.bounded_slices(batch["content"], 2**21):
            rows, spellings, contexts, counts = _find_matches(
                batch["content"][row_slice], lexicon
            )
            doc_ids = batch["doc_id"][row_slice].take(rows).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "spelling": spellings,
                    "context": contexts,
                    "count": counts,
                }
            )


def _find_matches(texts: pa.Array, lexicon: FuzzyLexicon) -> tuple[np.ndarray, ...]:
    """Count lexicon matches by text, term spelling variant and context bitmask."""
    words = tokenize(texts)
    terms, edits = lexicon.match(words.distinct)
    positions = np.flatnonzero((terms != NO_TERM)[words.codes])
    rows = words.offsets.searchsorted(positions, "right") - 1
    text_starts = words.offsets[rows]
    text_ends = words.offsets[rows + 1]

    def find_cue_positions(cues: tuple[str, ...]) -> np.ndarray:
        return np.flatnonzero(
            pc.is_in(words.distinct, pa.array(cues)).to_numpy(False)[words.codes]
        )

    def detect_nearby_cues(
        cue_positions: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = (
            np.maximum(positions - window, text_starts),
            positions,
            np.minimum(positions + window + 1, text_ends),
        )
        low, middle, high = (cue_positions.searchsorted(bound) for bound in bounds)
        return middle > low, high > middle

    quote_positions = find_cue_positions((QUOTE,))
    quote_is_open = (
        quote_positions.searchsorted(positions)
        - quote_positions.searchsorted(text_starts)
    ) % 2 == 1
    flags = {
        "quoted": quote_is_open
        & np.logical_and(*detect_nearby_cues(quote_positions, QUOTE_WINDOW_WORDS)),
        "reported": np.logical_or(
            *detect_nearby_cues(find_cue_positions(REPORTING_WORDS), CUE_WINDOW_WORDS)
        ),
        "addressed": np.logical_or(
            *detect_nearby_cues(find_cue_positions(ADDRESSING_WORDS), CUE_WINDOW_WORDS)
        ),
    }
    contexts = sum(flags[name] << bit for bit, name in enumerate(CONTEXT_FACTORS))
    word_ids = words.codes[positions]
    is_obfuscated = (edits[word_ids] > 0) & ~pc.utf8_is_alpha(
        words.distinct.take(word_ids)
    ).to_numpy(False)
    spellings = terms[word_ids] * len(_EDITS_PER_SPELLING) + np.where(
        is_obfuscated, _OBFUSCATED, edits[word_ids]
    )
    shape = len(texts), spellings.max(initial=0) + 1, _NUM_CONTEXTS
    flat_indices, counts = np.unique(
        np.ravel_multi_index((rows, spellings, contexts), shape), return_counts=True
    )
    return *np.unravel_index(flat_indices, shape), counts
