"""Intermediate tables materialized in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from yardline.session import get_checkpoint_dir, spark_settings
from yardline.sources.paths import StoragePath

# Small row groups keep write buffers small and let readers split a file of long texts.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}

# A job's shuffle files are never read again once its result is written, so they can be cleaned up.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StagingArea:
    """A temporary directory of tables, deleted when its ``with`` block exits or otherwise when the application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = StoragePath(
            spark, get_checkpoint_dir(spark)
        ).make_scratch_folder("corpus-")
        self._numbers = count()

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused path in the staging directory."""
        return str(self._folder.path / str(next(self._numbers)))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        with spark_settings(self._spark, SHUFFLE_CLEANUP_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_arrays(self, arrays: Mapping[str, np.ndarray]) -> str:
        """Write one shared copy of the arrays and return a path that tasks can pass to ``read_arrays``.

        Capturing large arrays in a task closure would leave a file on the driver and on every executor.
        """
        location = self.new_path()
        filesystem, path = resolve_arrow_path(location)
        with filesystem.open_output_stream(path) as file:
            np.savez(file, **arrays)
        return location


def read_arrays(location: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``StagingArea.store_arrays``."""
    filesystem, path = resolve_arrow_path(location)
    with filesystem.open_input_file(path) as file, np.load(file) as arrays:
        return dict(arrays)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or a Hadoop-style URI to an Arrow filesystem and path."""
    uri = f"file:{path}" if path.startswith("/") else path.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe="/:@"))
