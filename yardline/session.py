"""Spark session setup and shared utilities for jobs."""

from __future__ import annotations

import logging
import math
import tempfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardline.sources.paths import StoragePath

log = logging.getLogger("yardline")

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A model table has dozens of stages. These settings reduce per-stage codegen and plan description overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

# Target partition size for ``limit_partition_size``, in rows and in compressed bytes.
TASK_ROWS, TASK_BYTES = 250_000, 8 * 2**20
_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("yardline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def limit_partition_size(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily cap partition size and scale shuffle partitions to the estimated ``rows`` to sort or hash.

    Spark sizes partitions by compressed bytes, but rows of numbers and short strings are dozens of times
    larger in memory. Only actions run inside the block are affected, so materialize the result there.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        key: min(parse_bytes(spark.conf.get(key, str(TASK_BYTES))), TASK_BYTES)
        for key in _TASK_BYTES_SETTINGS
    }
    limits["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), math.ceil(rows / TASK_ROWS)
    )
    with spark_settings(spark, {key: str(limit) for key, limit in limits.items()}):
        yield


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), setting it on the SparkContext if needed.

    It must be accessible to all executors. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="yardline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory under the checkpoint directory. It is deleted when the application exits."""
    return str(
        StoragePath(spark, get_checkpoint_dir(spark))
        .make_scratch_folder("yardline-")
        .path
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_by_column(df: DataFrame, partition: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, allowing column pruning and, with ``partition``, partition pruning."""
    path = f"{create_temp_dir(df.sparkSession)}/rows"
    df.write.parquet(path, partitionBy=partition)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted weights. Uses Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[Key, Callable[[], Result]],
    at_once: int | None = None,
) -> dict[Key, Result]:
    """Run independent steps in a thread pool so that the cluster does not sit idle between stages."""
    with ThreadPoolExecutor(max_workers=at_once or max(len(steps), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
        return {key: future.result() for key, future in futures.items()}
