"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Tokens are ASCII-lowercased words and single punctuation marks. Each token is encoded as byte-level
subwords, and the network predicts every subword from its context. As a result, even rare words are
never out of vocabulary, either as targets or as context.
"""

from __future__ import annotations

import io
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from yardline.llm import ragged
from yardline.llm.byte_pairs import BytePairEncoder
from yardline.llm.corpus import BATCH_BYTES, apply_text_udf
from yardline.llm.learning import Adam, Parameters
from yardline.llm.staging import SHUFFLE_CLEANUP_CONF, StagingArea, read_arrays
from yardline.llm.window_network import WindowNetwork
from yardline.session import spark_settings

_TOKENS_PER_STEP = 2**14
_MODELS_PER_MERGE = 16
_MODEL_SCHEMA = "shard LONG, weight LONG, changes BINARY"


def encode(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (words plus punctuation marks) and the subword ``ids`` packed as binary."""

    def encode_batch(texts: pa.Array) -> dict[str, object]:
        words = _tokenize(texts)
        ids = ragged.concatenate(
            encoder.spell(words.distinct).take(words.codes), words.offsets
        )
        return {"n_tokens": np.diff(words.offsets), "ids": ids}

    encoded = apply_text_udf(
        encode_batch, "n_tokens LONG, ids BINARY", block_bytes=BATCH_BYTES
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


@dataclass(frozen=True)
class Vocabulary:
    """Subword frequencies: ``ranks`` maps each subword id to its frequency rank, and ``counts`` is indexed by rank."""

    ranks: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(cls, encoded_df: DataFrame, encoder: BytePairEncoder) -> Vocabulary:
        """Rank subwords by exact count in the output of ``encode``, breaking ties by id. Unused subwords rank last."""
        vocab_size, dtype = encoder.end_id, encoder.dtype

        def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                id_counts = np.bincount(
                    ragged.flatten_bytes(batch["ids"])[0].view(dtype)
                )
                yield pa.record_batch(
                    {"id": np.flatnonzero(id_counts), "count": id_counts[id_counts > 0]}
                )

        partial_counts_df = encoded_df.select("ids").mapInArrow(
            count_ids, "id LONG, count LONG"
        )
        totals = (
            partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(vocab_size, np.int64)
        counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
        order = np.argsort(-counts, kind="stable")
        return cls(order.argsort().astype(dtype), counts[order])

    def ranks_of(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert packed subword ids to a flat array of ranks (the network's input ids) and per-text offsets."""
        data, offsets = ragged.flatten_bytes(ids)
        return self.ranks[data.view(self.ranks.dtype)], offsets // self.ranks.itemsize


@dataclass(frozen=True)
class _LazyNetwork:
    """Network handle for task closures. Loads the weights from shared storage on first access."""

    location: str

    @cached_property
    def network(self) -> WindowNetwork:
        return WindowNetwork(read_arrays(self.location))


@dataclass(frozen=True)
class DistributedTrainer:
    """Trains for one epoch using local gradient descent and parameter averaging (McDonald, Hall and Mann, 2010).

    Documents are hash-partitioned into ``rounds``, and each round into shards of about ``shard_tokens`` subwords.
    Each shard masks a ``mask_rate`` fraction of its subwords and runs up to ``steps`` steps from the current weights.
    The weight deltas are averaged by tree aggregation, and only the mean is collected to the driver.
    """

    radius: int = 2
    hidden_size: int = 32
    rounds: int = 4
    shard_tokens: int = 4_000_000
    mask_rate: float = 0.15
    steps: int = 100
    learning_rate: float = 0.01
    seed: int = 42

    def fit(self, encoded_df: DataFrame, vocabulary: Vocabulary) -> WindowNetwork:
        """Train on the materialized output of ``encode``. Duplicate rows count once."""
        network = WindowNetwork.from_counts(
            vocabulary.counts, self.radius, self.hidden_size, self.seed
        )
        n_shards = max(
            math.ceil(vocabulary.counts.sum() / self.rounds / self.shard_tokens), 1
        )
        hashed_df = encoded_df.filter("length(ids) > 0").selectExpr(
            f"xxhash64({self.seed}, doc_id, ids) AS draw", "ids"
        )
        for round_index in range(self.rounds):
            round_df = hashed_df.filter(
                F.pmod("draw", F.lit(self.rounds)) == round_index
            ).distinct()
            by_shard = round_df.withColumn(
                "shard", F.pmod(F.xxhash64("draw"), F.lit(n_shards))
            ).groupBy("shard")
            with StagingArea(encoded_df.sparkSession) as staging:
                network = self._train_round(
                    network, vocabulary, by_shard, n_shards, staging
                )
        return network

    def _train_round(
        self,
        base_network: WindowNetwork,
        vocabulary: Vocabulary,
        by_shard: GroupedData,
        n_shards: int,
        staging: StagingArea,
    ) -> WindowNetwork:
        lazy_network = _LazyNetwork(staging.store_arrays(base_network.parameters))

        def train(rows: pa.Table) -> pa.Table:
            return self._train_shard(lazy_network.network, vocabulary, rows)

        averaged_df = _average_models(
            by_shard.applyInArrow(train, _MODEL_SCHEMA), n_shards
        )
        with spark_settings(averaged_df.sparkSession, SHUFFLE_CLEANUP_CONF):
            mean_updates = averaged_df.collect()
        if not mean_updates:
            return base_network
        parameters = {
            name: values.copy() for name, values in base_network.parameters.items()
        }
        for name, is_changed, deltas in _deserialize_weight_deltas(
            mean_updates[0]["changes"]
        ):
            parameters[name][is_changed] += deltas
        return WindowNetwork(parameters)

    def _train_shard(
        self, base_network: WindowNetwork, vocabulary: Vocabulary, rows: pa.Table
    ) -> pa.Table:
        rows = rows.sort_by("draw")
        network = WindowNetwork(
            {name: values.copy() for name, values in base_network.parameters.items()}
        )
        padded, positions = network.pad(
            *vocabulary.ranks_of(rows["ids"].combine_chunks())
        )
        rng = np.random.default_rng(abs(rows["draw"][0].as_py()))
        masked = rng.choice(
            positions, math.ceil(self.mask_rate * len(positions)), replace=False
        )
        batches = np.array_split(masked, min(self.steps, math.ceil(len(masked) / 256)))
        optimizer = Adam(network.parameters, self.learning_rate, len(batches))
        for batch in batches:
            optimizer.sparse_step(network.gradients(padded, batch))
        for name, values in base_network.parameters.items():
            network.parameters[name] -= values
        return _serialize_model_update(
            rows["shard"][0].as_py(), len(masked), network.parameters
        )


def pseudo_log_likelihood(
    encoded_df: DataFrame, vocabulary: Vocabulary, network: WindowNetwork
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` summed over all subwords, and per-token ``perplexity``.

    Tokens are words and punctuation marks. A text without tokens has log-likelihood 0 and a null perplexity.
    """
    lazy_network = _LazyNetwork(
        StagingArea(encoded_df.sparkSession).store_arrays(network.parameters)
    )

    def score(texts: pa.Array) -> np.ndarray:
        network = lazy_network.network
        ids, offsets = vocabulary.ranks_of(texts)
        padded, positions = network.pad(ids, offsets)
        batches = np.split(
            positions, range(_TOKENS_PER_STEP, len(positions), _TOKENS_PER_STEP)
        )
        return ragged.segment_sums(
            np.concatenate(
                [network.log_probabilities(padded, batch) for batch in batches]
            ),
            offsets,
            float,
        )

    scored_df = encoded_df.select(
        "doc_id",
        "n_tokens",
        apply_text_udf(score, "DOUBLE", F.col("ids")).alias("log_likelihood"),
    )
    return scored_df.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def score_corpus(
    docs: DataFrame,
    encoder: BytePairEncoder,
    trainer: DistributedTrainer = DistributedTrainer(),
) -> DataFrame:
    """Build a vocabulary and train a network on ``docs``, then score each document with ``pseudo_log_likelihood``.

    Null and blank texts have no tokens, and long texts are not truncated. Rows with a null id and
    duplicate rows are all scored. Other columns are ignored, and empty input produces empty output.
    """
    encoded_df = StagingArea(docs.sparkSession).store(encode(docs, encoder))
    vocabulary = Vocabulary.count(encoded_df, encoder)
    return pseudo_log_likelihood(
        encoded_df, vocabulary, trainer.fit(encoded_df, vocabulary)
    )


def _tokenize(texts: pa.Array) -> ragged.TokenizedTexts:
    return ragged.split_words(
        ragged.lower_ascii(texts), marks=string.punctuation.encode()
    )


def _average_models(models: DataFrame, n_shards: int) -> DataFrame:
    while n_shards > 1:
        grouped = models.withColumn(
            "merged", F.expr(f"shard DIV {_MODELS_PER_MERGE}")
        ).groupBy("merged")
        models = grouped.applyInArrow(_weighted_mean, _MODEL_SCHEMA)
        n_shards = math.ceil(n_shards / _MODELS_PER_MERGE)
    return models


def _weighted_mean(models: pa.Table) -> pa.Table:
    models = models.sort_by("shard")
    total_weight = sum(models["weight"].to_pylist())
    mean = {}
    for weight, payload in zip(models["weight"].to_pylist(), models["changes"]):
        for name, is_changed, deltas in _deserialize_weight_deltas(payload.as_py()):
            mean.setdefault(name, np.zeros(is_changed.shape, np.float32))[
                is_changed
            ] += (weight / total_weight * deltas)
    return _serialize_model_update(models["merged"][0].as_py(), total_weight, mean)


def _serialize_model_update(shard: int, weight: int, deltas: Parameters) -> pa.Table:
    """Serialize weight deltas as a bitmask plus the nonzero values, so an unchanged weight takes one bit."""
    buffer, arrays = io.BytesIO(), {}
    for name, values in deltas.items():
        is_changed = values != 0
        arrays |= {
            name: values[is_changed],
            f"{name}.bits": np.packbits(is_changed),
            f"{name}.shape": values.shape,
        }
    np.savez(buffer, names=list(deltas), **arrays)
    return pa.table(
        {"shard": [shard], "weight": [weight], "changes": [buffer.getvalue()]}
    )


def _deserialize_weight_deltas(
    payload: bytes,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each parameter's name, a mask of its changed weights, and their deltas."""
    arrays = np.load(io.BytesIO(payload))
    for name in arrays["names"].tolist():
        shape = arrays[f"{name}.shape"]
        yield name, np.unpackbits(arrays[f"{name}.bits"], count=shape.prod()).view(
            bool
        ).reshape(shape), arrays[name]
