"""A Parquet table with atomic overwrites: a failed write leaves the previous version intact."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from yardline.session import log
from yardline.sources.paths import StoragePath

_CURRENT_MARKER_PREFIX = "_CURRENT="
_NEXT_COPY = {None: "a", "a": "b", "b": "a"}


class ReplaceableTable:
    """A table stored as two copies, ``a`` and ``b``, with a marker file whose name identifies the active one.

    New data is written to the inactive copy, then committed by renaming the marker. The previous version
    stays readable until the following replacement. Only one writer may replace a table at a time.
    """

    def __init__(self, root: StoragePath):
        self._root = root

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current_copy() is not None

    def folder(self) -> StoragePath:
        """Return the directory of the active copy."""
        active_copy = self._current_copy()
        if active_copy is None:
            raise FileNotFoundError(
                f"There is no table at {self._root}; run the job that builds it first."
            )
        return self._root / active_copy

    def read(self) -> DataFrame:
        """Read the active copy of the table."""
        return self._root.spark.read.parquet(str(self.folder()))

    def replace(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage.

        ``validate`` runs on the written data before the commit and can raise to abort it.
        """
        active_copy = self._current_copy()
        next_copy = _NEXT_COPY[active_copy]
        df.write.mode("overwrite").parquet(str(self._root / next_copy))
        written_df = self._root.spark.read.schema(df.schema).parquet(
            str(self._root / next_copy)
        )
        if validate:
            validate(written_df)
        self._root.set_marker(_CURRENT_MARKER_PREFIX, next_copy)
        log.info("Wrote %s.", self._root / next_copy)
        return written_df

    def _current_copy(self) -> str | None:
        return self._root.marker(_CURRENT_MARKER_PREFIX)
