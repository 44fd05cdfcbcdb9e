"""Language identification with a byte-level convolutional network.

The model embeds bytes, applies filters of several widths over a fixed-length window, max-pools each
filter, and predicts the language with a softmax. Longer texts are split into multiple windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.llm import ragged
from yardline.llm.corpus import apply_text_udf, text_bytes
from yardline.llm.learning import (
    Adam,
    Parameters,
    softmax,
    softmax_error,
    sum_rows_by_index,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap enough to fit the widest filter, so no byte n-gram is lost at a window boundary.
_WINDOW_SPAN = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
_PADDING = ord(" ")
_EXCERPT_BYTES = 1024
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network, with ``languages`` as its output class labels."""

    languages: list[str]
    parameters: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rows_per_language: int = 2000,
        max_rows: int = 40_000,
        steps: int = 800,
        seed: int = 42,
    ) -> LanguageIdentifier:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        The stratified sample holds a 1 KiB excerpt from each of about ``rows_per_language`` rows per language,
        capped at ``max_rows`` in total. Rows and excerpts are chosen by hash, so the sample is independent
        of partitioning, and dominant languages are downsampled before their rows are shuffled or collected.
        """
        labelled = docs.filter("lang IS NOT NULL").select(
            F.col("lang").cast("string"),
            F.xxhash64("doc_id", "text").alias("draw"),
            "text",
        )
        language_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .limit(max_rows)
        )
        start = (
            F.pmod(
                "draw", F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(1))
            )
            + 1
        )
        sample = (
            labelled.join(F.broadcast(language_counts), "lang")
            .withColumn("place", (F.col("draw") / 2.0**64 + 0.5) * F.col("count"))
            .filter((F.col("place") <= rows_per_language) & _has_letter())
            .select(
                "lang",
                "place",
                F.substring(text_bytes(), start.cast("int"), _EXCERPT_BYTES).alias(
                    "excerpt"
                ),
            )
            .orderBy("place", "lang")
            .limit(max_rows)
            .toArrow()
        )
        languages, targets = np.unique(sample["lang"].to_pylist(), return_inverse=True)
        rng = np.random.default_rng(seed)
        parameters = _initial_parameters(len(languages), rng)
        if len(languages) > 1:
            _train(parameters, sample["excerpt"].combine_chunks(), targets, steps, rng)
        return cls(languages.tolist(), parameters)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score``, a length-weighted average over windows.

        Null texts and texts without letters get ``und`` and 0, as does every text if the model has no languages.
        Ties between languages are broken alphabetically, and every window of a long text contributes to its score.
        Returns one row per input row, including duplicates and null IDs. Other columns are ignored.
        """
        prediction = apply_text_udf(self._guess, "lang STRING, score DOUBLE")
        return docs.select(
            "doc_id", _has_letter().alias("has_letter"), prediction.alias("guess")
        ).select(
            "doc_id",
            F.when(F.col("has_letter"), F.col("guess.lang"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(F.col("has_letter"), F.col("guess.score"))
            .otherwise(0.0)
            .alias("score"),
        )

    def _guess(self, texts: pa.Array) -> dict[str, object]:
        if not self.languages:
            return {"lang": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        windows, weights, offsets = _split_into_windows(texts)
        batch_starts = range(0, len(windows), _WINDOWS_PER_BATCH)
        pooled = [
            _convolve(self.parameters, windows[i : i + _WINDOWS_PER_BATCH])[1].max(
                axis=0
            )
            for i in batch_starts
        ]
        probabilities = softmax(_classify(self.parameters, np.concatenate(pooled))[1])
        scores = ragged.segment_sums(
            probabilities * weights[:, None], offsets, np.float64
        )
        return {
            "lang": np.array(self.languages)[scores.argmax(axis=1)],
            "score": scores.max(axis=1) / scores.sum(axis=1),
        }


def _has_letter() -> Column:
    return text_bytes().cast("string").rlike(r"\p{L}")


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows covering the texts, their unpadded lengths, and the offsets of each text's windows."""
    data, offsets = ragged.flatten_bytes(ragged.lower_ascii(texts))
    lengths = np.diff(offsets) + 1
    window_offsets = ragged.lengths_to_offsets(
        (lengths + _WINDOW_SPAN - 1) // WINDOW_BYTES
    )
    padded = np.full(
        window_offsets[-1] * WINDOW_BYTES + _MAX_FILTER_WIDTH - 1, _PADDING, np.uint8
    )
    for start, low, high in zip(
        window_offsets * WINDOW_BYTES + 1, offsets, offsets[1:]
    ):
        padded[start : start + high - low] = data[low:high]
    rows = ragged.parent_indices(window_offsets)
    remaining = (
        lengths[rows] - (np.arange(len(rows)) - window_offsets[rows]) * WINDOW_BYTES
    )
    return (
        sliding_window_view(padded, _WINDOW_SPAN)[::WINDOW_BYTES],
        remaining.clip(0, WINDOW_BYTES),
        window_offsets,
    )


def _filter_mask() -> np.ndarray:
    """Build a mask that zeroes the weights beyond each filter's width, since all filters share one matrix."""
    return np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )


def _initial_parameters(language_count: int, rng: np.random.Generator) -> Parameters:
    mask = _filter_mask()
    parameters = {
        "embeddings": rng.normal(size=(256, EMBEDDING_SIZE)) / 2,
        "filters": rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        "filter_bias": np.zeros(mask.shape[1]),
        "output": np.zeros((mask.shape[1], language_count)),
        "output_bias": np.zeros(language_count),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def _convolve(
    parameters: Parameters, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded input patches and the filter responses, both indexed by position and window."""
    embedded = parameters["embeddings"].take(windows, axis=0).reshape(len(windows), -1)
    views = sliding_window_view(embedded, _MAX_FILTER_WIDTH * EMBEDDING_SIZE, axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    patches = np.ascontiguousarray(views.transpose(1, 0, 2))
    responses = patches.reshape(-1, patches.shape[2]) @ parameters["filters"]
    return patches, responses.reshape(WINDOW_BYTES, len(windows), -1)


def _classify(
    parameters: Parameters, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + parameters["filter_bias"], 0)
    return features, features @ parameters["output"] + parameters["output_bias"]


def _gradients(
    parameters: Parameters, windows: np.ndarray, targets: np.ndarray
) -> Parameters:
    """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to each filter's argmax."""
    patches, responses = _convolve(parameters, windows)
    features, logits = _classify(parameters, responses.max(axis=0))
    grad_logits = softmax_error(logits, targets) / len(windows)
    grad_pooled = grad_logits @ parameters["output"].T * (features > 0)
    max_positions = responses.argmax(axis=0)
    rows = np.arange(len(windows))[:, None]
    patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
        rows, max_positions
    ]
    grad_patches = grad_pooled[:, :, None] * parameters["filters"].T
    return {
        "embeddings": sum_rows_by_index(
            patch_bytes, grad_patches.reshape(-1, EMBEDDING_SIZE), 256
        ),
        "filters": np.einsum("wfp,wf->pf", patches[max_positions, rows], grad_pooled)
        * _filter_mask(),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": features.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def _train(
    parameters: Parameters,
    texts: pa.Array,
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place, randomly truncating about half of the windows so the model also handles short texts."""
    windows, weights, offsets = _split_into_windows(texts)
    window_targets = targets[ragged.parent_indices(offsets)]
    optimizer = Adam(parameters, 0.02, steps)
    for batch in rng.choice(
        len(windows), (steps, _WINDOWS_PER_BATCH), p=weights / weights.sum()
    ):
        lengths = rng.integers(8, 2 * WINDOW_BYTES, (len(batch), 1))
        truncated = np.where(
            np.arange(_WINDOW_SPAN) < lengths, windows[batch], _PADDING
        )
        optimizer.step(_gradients(parameters, truncated, window_targets[batch]))
