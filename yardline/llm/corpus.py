"""Shared helpers for corpus operators: text expressions, Arrow UDFs, sampling and filtering."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from yardline.llm.ragged import bounded_slices

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty and replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast(
        "binary"
    )


def row_key() -> Column:
    """Return a hash key that is stable across copies of a table. Only rows with the same id and text share a key."""
    return F.unhex(
        F.sha2(
            F.concat(F.format_string("%s:", "doc_id").cast("binary"), text_bytes()), 256
        )
    )


def dedup_sort_key(tiebreak_column: str) -> Column:
    """Return a sort key that orders documents by ascending id, nulls last, then by ``tiebreak_column``."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"), F.col("doc_id"), F.col(tiebreak_column)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def apply_text_udf(
    func: Callable[[pa.Array], object],
    result_type: str,
    texts: Column | None = None,
    block_bytes: int = 2**21,
) -> Column:
    """Apply ``func`` as an Arrow UDF over blocks of whole texts. ``texts`` defaults to ``text_bytes()``.

    ``func`` takes a binary array and returns one value per text: an array, or a mapping of arrays for a struct.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(values: object) -> pa.Array:
        if not isinstance(values, Mapping):
            return pa.array(values, arrow_type)
        children = [pa.array(values[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = [
            to_arrow_array(func(batch[row_slice]))
            for row_slice in bounded_slices(batch, block_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(
        text_bytes() if texts is None else texts
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample the ``max_rows`` labelled ids with the lowest hashes and return their rows with a ``label`` column.

    Null labels are ignored. If an id has multiple labels, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return df.join(
        F.broadcast(doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)),
        "doc_id",
    )


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in the single-column ``keys_df``.

    There are about as many keys as documents, so a sort-merge join is used instead of a broadcast.
    """
    keyed_docs = docs.select(
        row_key().alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_docs.join(
        keys_df.toDF("key").hint("merge"), "key", "left_semi"
    ).select("row.*")
