"""A merge-on-read Parquet table that applies each batch of changes exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardline.operators import joins
from yardline.operators.columns import union_by_name
from yardline.session import create_small_df
from yardline.sources.paths import StoragePath

# A merge triggers compaction when the number of deltas exceeds this limit.
MAX_DELTAS = 8

_MANIFEST_PREFIX = "_PARTS="
_INITIAL_BASE_DIR = "table"


class MergedTable:
    """A table with one row per non-null key, stored as a base plus deltas that are merged on read.

    ``combine`` reduces rows with the table's schema to one per key, for example by summing them
    or keeping the latest. Its result must not depend on row order or batch boundaries.

    A merge writes only its reduced batch. Deltas are periodically compacted into one, or into the
    base once they reach half its size, so amortized cost scales with the batch rather than the table.
    Each part is written to an unused directory and committed by atomically renaming a marker file,
    whose name lists the active parts and the last batch ID, so an interruption at any point is safe.
    Only one writer may merge at a time, and a DataFrame from ``read`` is valid only until the next compaction.
    """

    def __init__(
        self,
        root: StoragePath,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        partition: str | None = None,
    ):
        self._root = root
        self._spark = root.spark
        self._schema = schema
        self._keys = list(keys)
        self._combine = combine
        self._partition = partition

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._combined(self._state()[0])

    def merge(self, batch_df: DataFrame, batch_id: int | str | None = None) -> None:
        """Merge a batch into the table, skipping it if ``batch_id`` was already committed."""
        batch_name = uuid.uuid4().hex if batch_id is None else str(batch_id)
        parts, last_batch = self._state()
        if last_batch:
            (self._root / "merged" / last_batch).touch()
        if (self._root / "merged" / batch_name).exists():
            return
        base, *deltas = self._commit(parts, self._combine(batch_df), batch_name)
        if len(deltas) <= MAX_DELTAS:
            return
        if (
            2 * sum((self._root / delta).size() for delta in deltas)
            < (self._root / base).size()
        ):
            self._commit(
                [base],
                self._combine(union_by_name(map(self._read_part, deltas))),
                batch_name,
            )
        else:
            self.compact()

    def compact(self) -> None:
        """Compact all deltas into the base, which then holds the whole table as plain Parquet."""
        parts, last_batch = self._state()
        if len(parts) > 1:
            self._commit([], self._combined(parts), last_batch)

    def _state(self) -> tuple[list[str], str]:
        """Return the active parts (base first) and the last batch ID.

        Without a manifest, an externally written ``table`` directory is the initial base, if present.
        """
        manifest = self._root.marker(_MANIFEST_PREFIX)
        if manifest is None:
            return (
                [_INITIAL_BASE_DIR] if (self._root / _INITIAL_BASE_DIR).exists() else []
            ), ""
        parts, _, last_batch = manifest.partition("=")
        return parts.split("+"), last_batch

    def _commit(
        self, retained_parts: Sequence[str], rows: DataFrame, batch_name: str
    ) -> list[str]:
        active_parts = self._state()[0]
        new_part = next(
            name for index in count() if (name := f"part{index}") not in active_parts
        )
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(str(self._root / new_part), partitionBy=self._partition)
        self._root.set_marker(
            _MANIFEST_PREFIX, f"{'+'.join([*retained_parts, new_part])}={batch_name}"
        )
        return [*retained_parts, new_part]

    def _combined(self, parts: Sequence[str]) -> DataFrame:
        """Merge the base and deltas. For small deltas, broadcast their keys to avoid shuffling unchanged rows."""
        if not parts:
            return create_small_df(self._spark, [], self._schema)
        base_df, *delta_dfs = map(self._read_part, parts)
        if not delta_dfs:
            return base_df
        changes_df = union_by_name(delta_dfs)
        if changes_df.count() > joins.BROADCAST_ROWS:
            return self._combine(base_df.unionByName(changes_df))
        changed_keys = F.broadcast(changes_df.select(*self._keys))
        matched_df = base_df.join(changed_keys, self._keys, "left_semi").select(
            *base_df.columns
        )
        unchanged_df = base_df.join(changed_keys, self._keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            self._combine(matched_df.unionByName(changes_df))
        )

    def _read_part(self, part: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(str(self._root / part))
            .select(*self._schema.names)
        )
