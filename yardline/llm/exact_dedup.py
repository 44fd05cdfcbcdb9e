"""Exact deduplication with stateful streaming, using only DataFrame functions.

Documents can arrive in any number of batches. Each document appends a narrow row to a ledger, and
a streaming aggregation over the ledger keeps one RocksDB row per digest: the smallest id seen, its
locator (row key), and the occurrence count. There is no watermark, so state never expires.
To guard against hash collisions, every digest match is verified by looking up both texts by
locator and comparing them byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yardline.llm.corpus import filter_by_row_keys, row_key, dedup_sort_key, text_bytes
from yardline.llm.staging import StagingArea
from yardline.operators.joins import join_dimension
from yardline.session import create_small_df, spark_settings
from yardline.sources.paths import StoragePath

_LEDGER_SCHEMA = "doc_id LONG, locator BINARY, digest BINARY"
_STATE_SCHEMA = "digest BINARY, keep_id LONG, keep_locator BINARY, count LONG"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalized_text() -> Column:
    """Return the text bytes with ASCII whitespace runs collapsed to one space. The regex skips single spaces."""
    return F.regexp_replace(text_bytes().cast("string"), r"\s(?:\s+|(?<! ))", " ").cast(
        "binary"
    )


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``content``."""
    return F.unhex(F.sha2(content, 256))


class DigestIndex:
    """A deduplication index with its ledger, state and checkpoints in one folder. Reopen the folder to resume.

    Texts are compared by ``normalized_text``, so null equals empty. Among duplicates the smallest id is
    kept, with nulls ordered last. Rows with the same id and text are treated as redeliveries of one
    document: each counts towards ``group_size``, and all get the same result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._root = StoragePath(spark, folder)
        self._digest = digest
        self._ledger = str(self._root / "ledger")

    def add(self, docs: DataFrame) -> None:
        """Index a batch DataFrame or a stream's new rows. Use either batches or a single stream per index."""
        entries = docs.select(
            F.col("doc_id").cast("long"),
            row_key().alias("locator"),
            self._digest(normalized_text()).alias("digest"),
        )
        if docs.isStreaming:
            self._drain(
                entries.writeStream.format("parquet").option("path", self._ledger),
                "arrivals",
            )
        else:
            entries.write.mode("append").parquet(self._ledger)
        ledger = self._spark.readStream.schema(_LEDGER_SCHEMA).parquet(self._ledger)
        groups = ledger.groupBy("digest").agg(
            F.min(dedup_sort_key("locator")), F.count("*")
        )
        with spark_settings(self._spark, _STATE_STORE_CONF):
            self._drain(
                groups.writeStream.outputMode("update").format("noop"), "digests"
            )

    def state(self) -> DataFrame:
        """Read the state store: one row per ``digest`` with its ``keep_id``, ``keep_locator`` and ``count``."""
        if not (self._root / "digests" / "commits").names():
            return create_small_df(self._spark, [], _STATE_SCHEMA)
        state_df = self._spark.read.format("statestore").load(
            str(self._root / "digests")
        )
        return state_df.selectExpr(
            "key.digest",
            "value.min.doc_id AS keep_id",
            "value.min.locator AS keep_locator",
            "value.count",
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``locator``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each indexed row.

        Locators are looked up in ``docs``, so it must contain every row added so far.
        """
        with StagingArea(self._spark) as staging:
            state_df = staging.store(self.state())
            ledger = self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger)
            entries = staging.store(
                join_dimension(
                    ledger,
                    state_df,
                    ["digest"],
                    ["locator"],
                    "inner",
                    key_counts=state_df,
                )
            )
            verified_df = entries.filter("count = 1").unionByName(
                _resolve_hash_collisions(entries.filter("count > 1"), docs, staging)
            )
            columns = (
                "doc_id",
                "locator",
                "digest",
                "keep_id",
                "count AS group_size",
                "locator = keep_locator AS kept",
            )
            return StagingArea(self._spark).store(verified_df.selectExpr(*columns))

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(self._root / name)
        ).awaitTermination()


def _resolve_hash_collisions(
    candidates: DataFrame, docs: DataFrame, staging: StagingArea
) -> DataFrame:
    """Compare each candidate's bytes with its canonical document's, and regroup hash collisions by content."""
    texts = docs.select(row_key().alias("locator"), "text")
    content_df = staging.store(
        texts.join(staging.store(candidates.distinct()), "locator").select(
            *candidates.columns, normalized_text().alias("content")
        )
    )
    canonical_df = (
        content_df.filter("locator = keep_locator")
        .selectExpr("digest", "content AS kept_content")
        .distinct()
    )
    compared_df = staging.store(
        join_dimension(
            content_df, canonical_df, ["digest"], ["locator"], "inner"
        ).selectExpr(
            *candidates.columns,
            "content != kept_content AS differs",
            "IF(differs, content, X'') AS content",
        )
    )
    if compared_df.filter("differs").isEmpty():
        return compared_df.select(*candidates.columns)
    keys = ["digest", "differs", "content"]
    groups = compared_df.groupBy(*keys).agg(
        F.min(dedup_sort_key("locator")).alias("first"), F.count("*").alias("count")
    )
    resolved_groups = groups.selectExpr(
        *keys, "first.doc_id AS keep_id", "first.locator AS keep_locator", "count"
    )
    return join_dimension(
        compared_df.select("doc_id", "locator", *keys),
        resolved_groups,
        keys,
        ["locator"],
        "inner",
    ).select(*candidates.columns)


def find_exact_duplicates(
    docs: DataFrame, stream_df: DataFrame | None = None
) -> DataFrame:
    """Find duplicates in ``docs`` using a temporary index, built from ``stream_df`` (the same rows) if given."""
    with StagingArea(docs.sparkSession) as staging:
        index = DigestIndex(docs.sparkSession, staging.new_path())
        index.add(docs if stream_df is None else stream_df)
        return index.verdicts(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per distinct normalized text, preserving all input columns.

    Texts are compared in full. The smallest id is kept, ties are broken by locator, and identical
    rows are reduced to one. Empty input produces an empty result.
    """
    return filter_by_row_keys(
        docs, find_exact_duplicates(docs).filter("kept").select("locator")
    )
