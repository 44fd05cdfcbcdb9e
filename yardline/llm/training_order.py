"""Token shards stored in training order, so a trainer can read them sequentially and resume at any step.

Documents are shuffled by a keyed hash, concatenated into one token stream and split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a *slot*, its position in training order.
Each slot range is one fixed-stride shard file, so slot ``s`` maps to a known file and byte offset::

    FOLDER/shard-000000.bin ...   little-endian token ids, no header
    FOLDER/layout.json            written last; marks the output as complete
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yardline.llm.byte_pairs import BytePairEncoder
from yardline.llm.corpus import text_bytes
from yardline.llm.feistel import FeistelPermutation
from yardline.llm.staging import StagingArea, resolve_arrow_path
from yardline.session import create_small_df
from yardline.sources.paths import StoragePath

_LAYOUT_FILE = "layout.json"
# Token offsets are computed within at most 2 ** 16 sections, so only section sizes are collected to the driver.
_SECTION_BITS = 16
_INDEX_FIELDS = pa.schema(
    dict.fromkeys(
        ["slot", "sequence_id", "shard", "byte_offset", "n_tokens"], pa.int64()
    )
    | {"doc_ids": pa.list_(pa.int64()), "tokens_sha256": pa.string()}
)
_INDEX_SCHEMA = from_arrow_schema(_INDEX_FIELDS)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any sequence in the shard files."""

    key: str
    token_count: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int

    @property
    def sequence_count(self) -> int:
        """Number of sequences. The last one in the stream is padded with ``end_id``."""
        return -(-self.token_count // self.sequence_length)

    @property
    def shard_count(self) -> int:
        """Number of shards. Only the last one may be partially filled."""
        return -(-self.sequence_count // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        """Size of one token id in bytes."""
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        """Permutation that maps a sequence's position in the stream to its slot."""
        return FeistelPermutation(self.sequence_count, self.key)


def write_shards(
    docs: DataFrame,
    encoder: BytePairEncoder,
    folder: str,
    key: str = "0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    pass_count: int = 2,
) -> DataFrame:
    """Write the shards to a new or incomplete ``folder`` and return their index, one row per slot.

    The index records each sequence's location, unpadded length (``n_tokens``), ``doc_ids`` and checksum.
    The output is deterministic for the same rows and arguments. Every row is written; a null or empty
    text becomes a single end token, and an empty input produces no shards. Writing is split into up to
    ``pass_count`` passes, so shuffle files hold only a fraction of the tokens at a time.
    """
    spark = docs.sparkSession
    root = StoragePath(spark, folder)
    if (root / _LAYOUT_FILE).exists():
        raise FileExistsError(f"{root} holds finished shards already.")
    output = StagingArea(spark)
    indexes = [create_small_df(spark, [], _INDEX_SCHEMA)]
    with StagingArea(spark) as staging:
        stream_df, token_count = _build_token_stream(docs, encoder, key, staging)
        layout = ShardLayout(
            key,
            token_count,
            sequence_length,
            sequences_per_shard,
            encoder.dtype.str,
            encoder.end_id,
        )
        spans_df = _split_into_sequences(stream_df, layout)
        shards_per_pass = max(math.ceil(layout.shard_count / pass_count), 1)
        for first_shard in range(0, layout.shard_count, shards_per_pass):
            partition = F.expr(f"int(slot DIV {sequences_per_shard} - {first_shard})")
            pass_df = spans_df.where(
                partition.between(0, shards_per_pass - 1)
            ).repartitionById(shards_per_pass, partition)
            write = partial(_write_shard, folder=str(root), layout=layout)
            indexes.append(
                output.store(
                    pass_df.sortWithinPartitions("slot", "start").mapInArrow(
                        write, _INDEX_SCHEMA
                    )
                )
            )
    _write_atomically(
        str(root), _LAYOUT_FILE, [json.dumps(asdict(layout), indent=2).encode()]
    )
    return reduce(DataFrame.unionByName, indexes)


class ShardReader:
    """Reads a completed folder of shards without Spark."""

    def __init__(self, folder: str):
        self._files, self._path = resolve_arrow_path(folder)
        with self._files.open_input_stream(f"{self._path}/{_LAYOUT_FILE}") as file:
            self.layout = ShardLayout(**json.load(file))

    def sequences(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order. To resume, set ``first_slot`` to the number already consumed."""
        first_shard, slot_in_shard = divmod(first_slot, self.layout.sequences_per_shard)
        for shard in range(first_shard, self.layout.shard_count):
            with self._files.open_input_file(
                f"{self._path}/{_shard_name(shard)}"
            ) as file:
                file.seek(
                    slot_in_shard * self.layout.stride if shard == first_shard else 0
                )
                while sequence := file.read(self.layout.stride):
                    yield np.frombuffer(sequence, self.layout.dtype)


def _build_token_stream(
    docs: DataFrame, encoder: BytePairEncoder, key: str, staging: StagingArea
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens``, ``start`` offset in the stream and ``size``, plus the total token count."""
    sort_key = F.xxhash64(F.lit(key), F.col("doc_id").cast("long"), text_bytes())
    encoded_df = (
        docs.select(
            F.col("doc_id").cast("long"),
            sort_key.alias("draw"),
            encoder.ids().alias("tokens"),
        )
        .withColumn("section", F.shiftright("draw", 64 - _SECTION_BITS))
        .withColumn("size", F.expr(f"length(tokens) DIV {encoder.dtype.itemsize}"))
    )
    end_expr = "sum(size) OVER (PARTITION BY section ORDER BY draw, doc_id ROWS UNBOUNDED PRECEDING)"
    indexed_df = staging.store(
        encoded_df.selectExpr(
            "doc_id", "tokens", "size", "section", f"{end_expr} - size AS start"
        )
    )
    sizes = dict(sorted(indexed_df.groupBy("section").sum("size").collect()))
    offsets_df = create_small_df(
        docs.sparkSession,
        zip(sizes, accumulate(sizes.values(), initial=0)),
        "section LONG, base LONG",
    )
    stream_df = indexed_df.join(F.broadcast(offsets_df), "section").selectExpr(
        "doc_id", "tokens", "size", "base + start AS start"
    )
    return stream_df, sum(sizes.values())


def _split_into_sequences(stream_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and tag each token span with its sequence's ``slot``."""
    length = layout.sequence_length
    token_bytes = layout.token_bytes
    low = f"greatest(sequence_id * {length} - start, 0)"
    high = f"least((sequence_id + 1) * {length} - start, size)"

    @F.arrow_udf("long")
    def get_slot(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(layout.permutation.forward(sequence_ids.to_numpy()))

    spans_expr = f"""inline(transform(
        sequence(start DIV {length}, (start + size - 1) DIV {length}),
        sequence_id -> struct(sequence_id, substring(tokens, {low} * {token_bytes} + 1, ({high} - {low}) * {token_bytes}))
    )) AS (sequence_id, tokens)"""
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return stream_df.selectExpr("doc_id", "start", spans_expr).withColumn(
        "slot", get_slot.asNondeterministic()("sequence_id")
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write one partition of sorted token spans to a shard file and yield its index rows."""
    index_rows, sequences = [], []
    padding = np.array(layout.end_id, layout.dtype).tobytes()
    for slot, group in groupby(
        (span for batch in batches for span in batch.to_pylist()), itemgetter("slot")
    ):
        spans = list(group)
        tokens = b"".join(span["tokens"] for span in spans)
        n_tokens = len(tokens) // layout.token_bytes
        sequences.append(tokens + padding * (layout.sequence_length - n_tokens))
        shard, slot_in_shard = divmod(slot, layout.sequences_per_shard)
        index_rows.append(
            {
                "slot": slot,
                "sequence_id": spans[0]["sequence_id"],
                "shard": shard,
                "byte_offset": slot_in_shard * layout.stride,
                "n_tokens": n_tokens,
                "doc_ids": [span["doc_id"] for span in spans],
                "tokens_sha256": hashlib.sha256(sequences[-1]).hexdigest(),
            }
        )
    if index_rows:
        _write_atomically(folder, _shard_name(index_rows[0]["shard"]), sequences)
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_FIELDS)


def _write_atomically(folder: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically via a temporary file. Task retries are idempotent, as they write the same bytes."""
    filesystem, path = resolve_arrow_path(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as file:
        file.writelines(chunks)
    filesystem.move(temp_path, f"{path}/{name}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"
