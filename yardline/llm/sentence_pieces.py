"""SentencePiece encoding over a deduplicated table of the corpus's words, and decoding.

If no piece of a model spans a word boundary (the next word's whitespace marker), a text's token ids
are the concatenated ids of its marker-prefixed words. Natural text has far fewer distinct words than
total words, so the corpus is encoded in three steps:

1. Each *block* of documents is dictionary-encoded as its distinct words and a word index per position.
2. The words of all blocks are hash-partitioned into *buckets*, where each is tokenized once per corpus.
3. The token ids are shuffled back to the requesting blocks and joined by position.

A block requests each distinct word only once, so frequent words cause no skew. Each request and
response between a block and a bucket is shuffled as one compressed payload (the ``parcel`` column)
rather than one row per word.

A bucket that is too large for one task has its payloads split across *relays*. A relay acts as a
block: it deduplicates its words, requests them from sub-buckets, and returns the ids. This keeps
task and payload sizes bounded as the vocabulary grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from xxhash import xxh32_intdigest

from yardline.llm import ragged
from yardline.llm.corpus import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    apply_text_udf,
    text_bytes,
)
from yardline.llm.parcels import serialize_arrays, deserialize_arrays
from yardline.llm.staging import StagingArea
from yardline.session import get_shuffle_partitions

SPACE_MARKER = "\u2581"
ID_TYPE = np.dtype("<u4")

_PAYLOAD_SCHEMA = "block BINARY, bucket LONG, parcel BINARY"
# Maximum buckets per block, and sub-buckets per relay. A higher fan-out would make payloads too small.
_BLOCK_FAN_OUT, _RELAY_FAN_OUT = 256, 64
_WORDS_PER_CALL = 2**14
_POSITIONS_PER_BATCH = 2**16


class SentencePieceCodec:
    """Encoder and decoder that matches the sentencepiece library, with BOS and EOS ids and no sampling.

    Token ids are stored as one binary value of little-endian 32-bit integers. A null or empty text encodes
    to just BOS and EOS and decodes to the empty string. Models that cannot be applied word by word are
    rejected. ``bucket_bytes`` is the target size of compressed words per task and only affects performance.
    """

    def __init__(self, model_file: str, bucket_bytes: int = 16 * 2**20):
        self._bucket_bytes = bucket_bytes
        self._model = Path(model_file).read_bytes()
        self._word_model, self._prefix = _word_model(self._model)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row, including duplicates and rows with a null id.

        Texts are never truncated. Other columns are ignored, and empty input produces empty output.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("content"))
        split_blocks = partial(
            self._split_blocks,
            buckets=min(get_shuffle_partitions(spark), _BLOCK_FAN_OUT),
        )

        def assemble_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self._assemble_block(pa.Table.from_batches(batches))

        output_staging = StagingArea(spark)
        with StagingArea(spark) as staging:
            payloads = staging.store(texts.mapInArrow(split_blocks, _PAYLOAD_SCHEMA))
            responses = self._answers(payloads.filter("bucket >= 0"), output_staging)
            positions = output_staging.store(payloads.filter("bucket < 0"))
        blocks = positions.unionByName(responses).groupBy("block")
        return blocks.applyInArrow(
            assemble_block, "doc_id LONG, n_tokens LONG, ids BINARY"
        )

    def decode(self, ids: Column) -> Column:
        """Decode a column of token ids to text. Null decodes to the empty string."""
        return apply_text_udf(self._decode, "STRING", F.coalesce(ids, F.lit(b"")))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _word_processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._word_model)

    def _split_blocks(
        self, batches: Iterator[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in ragged.bounded_slices(batch["content"], BATCH_BYTES):
                payloads = _split_block(
                    self._marked_words(batch["content"][rows]),
                    batch["doc_id"][rows],
                    buckets,
                )
                block_ids = [uuid.uuid4().bytes] * len(payloads)
                yield pa.record_batch(
                    {
                        "block": block_ids,
                        "bucket": list(payloads),
                        "parcel": list(payloads.values()),
                    }
                )

    def _marked_words(self, texts: pa.Array) -> ragged.TokenizedTexts:
        """Split texts before each run of spaces. Literal markers are treated as spaces, as in the model."""
        normalized = pc.replace_substring(
            texts.cast(pa.binary()), SPACE_MARKER.encode(), b" "
        )
        prefixed = pc.if_else(
            pc.equal(normalized, b""),
            normalized,
            pc.binary_join_element_wise(self._prefix, normalized, b""),
        )
        data, offsets = ragged.flatten_bytes(prefixed)
        is_space = data == ord(" ")
        return ragged.split_words_at(
            data, offsets, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        )

    def _answers(
        self, requests: DataFrame, output: StagingArea, level: int = 1
    ) -> DataFrame:
        """Return a token id payload for each word payload. Each relay level at least halves a bucket's payloads."""

        def segment_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self._segment_bucket(batches)

        def forward_requests(relay_requests: pa.Table) -> pa.Table:
            return _PayloadBatch(relay_requests, level).requests()

        def route_responses(
            relay_requests: pa.Table, bucket_responses: pa.Table
        ) -> pa.Table:
            return _PayloadBatch(relay_requests, level).answers(bucket_responses)

        relays = F.expr(
            f"least(ceil(sum(length(parcel)) / {self._bucket_bytes}), count(*) DIV 2)"
        ).alias("relays")
        relay_count = (
            requests.groupBy("bucket").agg(relays).agg(F.max("relays")).first()[0] or 0
        )
        if relay_count <= 1:
            return output.store(
                requests.groupBy("bucket").applyInArrow(segment_bucket, _PAYLOAD_SCHEMA)
            )
        relay_key = F.concat_ws(
            ":", "bucket", F.pmod(F.xxhash64("block"), F.lit(relay_count))
        ).cast("binary")
        by_relay = requests.withColumn("relay", relay_key).groupBy("relay")
        with StagingArea(requests.sparkSession) as staging:
            responses = self._answers(
                staging.store(by_relay.applyInArrow(forward_requests, _PAYLOAD_SCHEMA)),
                staging,
                level + 1,
            )
            return output.store(
                by_relay.cogroup(responses.groupBy("block")).applyInArrow(
                    route_responses, _PAYLOAD_SCHEMA
                )
            )

    def _segment_bucket(
        self, requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the token ids for each word payload. Only the bucket's distinct words are cached in memory."""
        cached_words = cached_ids = pa.array([], pa.binary())
        for batch in requests:
            word_arrays = [
                _to_binary_array(*deserialize_arrays(payload), np.uint8)
                for payload in batch["parcel"].to_pylist()
            ]
            encoded = pa.concat_arrays([cached_words, *word_arrays]).dictionary_encode()
            bounds = len(cached_words) + ragged.lengths_to_offsets(
                [len(words) for words in word_arrays]
            )
            cached_ids = pa.concat_arrays(
                [cached_ids, *self._segment(encoded.dictionary[len(cached_words) :])]
            )
            cached_words = encoded.dictionary
            responses = [
                _serialize_ids(cached_ids.take(encoded.indices[start:stop]))
                for start, stop in pairwise(bounds)
            ]
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "bucket": batch["bucket"],
                    "parcel": responses,
                }
            )

    def _segment(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words[start : start + _WORDS_PER_CALL]
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            ids = self._word_processor.encode(word_batch, num_threads=1)
            lengths = np.fromiter(map(len, ids), np.int64)
            yield ragged.binary_array(
                np.fromiter(chain.from_iterable(ids), ID_TYPE),
                ragged.lengths_to_offsets(lengths),
            )

    def _assemble_block(self, payloads: pa.Table) -> Iterator[pa.RecordBatch]:
        positions, *responses = map(
            deserialize_arrays, payloads.sort_by("bucket")["parcel"].to_pylist()
        )
        doc_ids, has_id, word_counts, bucket_ids, ranks = positions
        responses.append(
            [np.array([self._processor.bos_id(), self._processor.eos_id()]), [1, 1]]
        )
        id_lookup = pa.concat_arrays(
            [_to_binary_array(*response, ID_TYPE) for response in responses]
        )
        is_singleton = ranks == 0
        ranks[is_singleton] = (
            np.arange(len(bucket_ids) - is_singleton.sum(), len(bucket_ids)) + 1
        )
        index_by_rank = np.empty(len(bucket_ids) + 1, np.int32)
        index_by_rank[bucket_ids.argsort(kind="stable") + 1] = np.arange(
            len(bucket_ids)
        )
        offsets = ragged.lengths_to_offsets(word_counts)
        doc_ids = pa.array(doc_ids, mask=has_id == 0)
        for rows in ragged.even_slices(offsets, _POSITIONS_PER_BATCH):
            bounds = offsets[rows.start : rows.stop + 1]
            indices = index_by_rank[ranks[bounds[0] : bounds[-1]]]
            bounds = bounds - bounds[0]
            bos_eos_indices = np.tile(
                [len(id_lookup) - 2, len(id_lookup) - 1], len(bounds) - 1
            )
            indices = np.insert(indices, np.repeat(bounds, 2)[1:-1], bos_eos_indices)
            ids = ragged.concatenate(
                id_lookup.take(indices), bounds + 2 * np.arange(len(bounds))
            )
            n_tokens = np.diff(ragged.flatten_bytes(ids)[1]) // ID_TYPE.itemsize
            yield pa.record_batch(
                {"doc_id": doc_ids[rows], "n_tokens": n_tokens, "ids": ids}
            )

    def _decode(self, values: pa.Array) -> list[str]:
        id_lists = (np.frombuffer(ids, ID_TYPE).tolist() for ids in values.to_pylist())
        return [self._processor.decode(ids) if ids else "" for ids in id_lists]


class _PayloadBatch:
    """One relay's subset of a bucket's payloads. Word indices are deterministic, so they need not be stored."""

    def __init__(self, payloads: pa.Table, level: int):
        self._parcels = payloads.sort_by("block")
        word_arrays = [
            _to_binary_array(*deserialize_arrays(payload), np.uint8)
            for payload in self._parcels["parcel"].to_pylist()
        ]
        self._bounds = ragged.lengths_to_offsets([len(words) for words in word_arrays])
        self._words = pa.concat_arrays(word_arrays).dictionary_encode()
        self._homes = _homes(self._words.dictionary, _RELAY_FAN_OUT, level)

    def requests(self) -> pa.Table:
        """Partition the distinct words into one request payload per sub-bucket."""
        payloads = _serialize_words_by_bucket(self._words.dictionary, self._homes)
        base_bucket = self._parcels["bucket"][0].as_py() * _RELAY_FAN_OUT % 2**62
        block_ids = pa.repeat(self._parcels["relay"][0], len(payloads))
        return pa.table(
            {
                "block": block_ids,
                "bucket": [base_bucket + bucket for bucket in payloads],
                "parcel": list(payloads.values()),
            }
        )

    def answers(self, bucket_responses: pa.Table) -> pa.Table:
        """Build a token id payload for each of the relay's input payloads from the responses to its ``requests``."""
        payloads = bucket_responses.sort_by("bucket")["parcel"].to_pylist()
        id_lookup = pa.concat_arrays(
            [
                _to_binary_array(*deserialize_arrays(payload), ID_TYPE)
                for payload in payloads
            ]
        )
        indices = self._homes.argsort(kind="stable").argsort()[
            self._words.indices.to_numpy()
        ]
        responses = [
            _serialize_ids(id_lookup.take(indices[start:stop]))
            for start, stop in pairwise(self._bounds)
        ]
        return self._parcels.select(["block", "bucket"]).append_column(
            "parcel", [responses]
        )


def _word_model(serialized: bytes) -> tuple[bytes, bytes]:
    """Validate the model and return it with ``add_dummy_prefix`` disabled, along with the prefix it originally added."""
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    normalizer = model.normalizer_spec
    trainer = model.trainer_spec
    if trainer.treat_whitespace_as_suffix or any(
        SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER) for piece in model.pieces
    ):
        raise ValueError("This model has pieces that cross a white-space marker.")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
    ):
        raise ValueError(
            "This model normalizes its input, which can move the borders between words."
        )
    prefix = b" " if normalizer.add_dummy_prefix else b""
    normalizer.add_dummy_prefix = False
    return model.SerializeToString(), prefix


def _split_block(
    words: ragged.TokenizedTexts, doc_ids: pa.Array, buckets: int
) -> dict[int, bytes]:
    """Serialize a block into one word payload per bucket, plus the positions payload under key -1.

    Each position stores its word's frequency rank, so most values are small. Words that occur once
    are ranked last in order of appearance, so they can all be stored as 0 and recovered in sequence.
    """
    counts = np.bincount(words.codes)
    order = (-counts).argsort(kind="stable")
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(1, len(order) + 1) * (counts[order] > 1)
    ranked_words = words.distinct.take(order)
    bucket_ids = _homes(ranked_words, buckets, level=0)
    ids = doc_ids.fill_null(0).to_numpy().view(np.uint64)
    has_id = doc_ids.is_valid().to_numpy(False)
    return {
        -1: serialize_arrays(
            ids, has_id, np.diff(words.offsets), bucket_ids, ranks[words.codes]
        ),
        **_serialize_words_by_bucket(ranked_words, bucket_ids),
    }


def _homes(words: pa.Array, buckets: int, level: int) -> np.ndarray:
    """Return each word's hash bucket, using a different seed at each level."""
    return (
        np.fromiter(
            map(xxh32_intdigest, words.to_numpy(False), repeat(level)), np.int64
        )
        % buckets
    )


def _serialize_words_by_bucket(
    words: pa.Array, bucket_ids: np.ndarray
) -> dict[int, bytes]:
    payloads = {}
    for bucket, indices in enumerate(
        np.split(bucket_ids.argsort(kind="stable"), np.bincount(bucket_ids).cumsum())
    ):
        if len(indices):
            data, offsets = ragged.flatten_bytes(words.take(indices))
            payloads[bucket] = serialize_arrays(data, np.diff(offsets))
    return payloads


def _serialize_ids(ids: pa.Array) -> bytes:
    data, offsets = ragged.flatten_bytes(ids)
    return serialize_arrays(data.view(ID_TYPE), np.diff(offsets) // ID_TYPE.itemsize)


def _to_binary_array(
    values: np.ndarray, lengths: np.ndarray, dtype: np.dtype
) -> pa.Array:
    return ragged.binary_array(values.astype(dtype), ragged.lengths_to_offsets(lengths))
