"""A season-partitioned Parquet dataset with incremental, resumable loads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardline.session import log, run_concurrently, create_small_df
from yardline.sources.paths import COMPLETION_MARKER, StoragePath

# Concurrent writes keep the cluster busy while one finishes. An interruption loses at most this many writes.
MAX_CONCURRENT_WRITES = 6

# Added to an existing partition before an overwrite. If it remains afterwards, the input had no rows for that season.
_REPLACING_MARKER = "_REPLACING"


class SeasonStore:
    """A Parquet dataset partitioned by season, with a completion marker in each completed partition.

    A partition without the marker is never read and is overwritten by the next load. A completed
    partition may be empty. Concurrent loads into the same store are not supported.
    """

    def __init__(self, root: StoragePath, partition_column: str = "season"):
        self.root = root
        self.column = partition_column

    def folder(self, season: int) -> StoragePath:
        """Return the partition directory for a season."""
        return self.root / f"{self.column}={season}"

    def finished(self) -> set[int]:
        """Return the seasons that have a completion marker."""
        prefix = f"{self.column}="
        existing_seasons = (
            int(name.removeprefix(prefix))
            for name in self.root.names()
            if name.startswith(prefix)
        )
        return {
            season
            for season in existing_seasons
            if (self.folder(season) / COMPLETION_MARKER).exists()
        }

    def finished_at(self) -> dict[int, int]:
        """Map each completed season to the modification time of its completion marker."""
        return {
            season: (self.folder(season) / COMPLETION_MARKER).modified_at()
            for season in self.finished()
        }

    def pending(self, seasons: Iterable[int], force: bool = False) -> list[int]:
        """Return the requested seasons that a load would write, in ascending order."""
        return sorted(set(seasons) if force else set(seasons) - self.finished())

    def load(
        self,
        df: DataFrame,
        seasons: Iterable[int],
        force: bool = False,
        seasons_per_write: int = 1,
    ) -> list[int]:
        """Write the missing seasons, or all requested seasons if ``force`` is set, and return those written.

        Each write commits independently as soon as it finishes. A larger ``seasons_per_write`` reduces
        scans of a source that is not partitioned by season, but loses more work if the load is interrupted.
        """
        pending = self.pending(seasons, force)
        self.in_steps(partial(self.replace, df), pending, seasons_per_write)
        return pending

    def in_steps(
        self,
        write: Callable[[Sequence[int]], None],
        seasons: Sequence[int],
        seasons_per_write: int,
    ) -> None:
        """Call ``write`` concurrently on batches of seasons. A failure is raised after the other batches finish."""
        write_tasks = {
            batch: partial(write, batch)
            for batch in batched(seasons, seasons_per_write)
        }
        run_concurrently(self.root.spark, write_tasks, at_once=MAX_CONCURRENT_WRITES)

    def replace(self, df: DataFrame, seasons: Sequence[int]) -> None:
        """Overwrite the given season partitions in one job. Existing data stays readable until it commits."""
        existing_seasons = [
            season for season in seasons if self.folder(season).exists()
        ]
        df = df.filter(F.col(self.column).isin(*seasons))
        if len(seasons) == 1 and not existing_seasons:
            df.drop(self.column).write.parquet(str(self.folder(seasons[0])))
        else:
            for season in existing_seasons:
                (self.folder(season) / _REPLACING_MARKER).touch()
            writer = df.write.partitionBy(self.column).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(str(self.root))
        for season in seasons:
            if (
                season in existing_seasons
                and (self.folder(season) / _REPLACING_MARKER).exists()
            ):
                df.drop(self.column).limit(0).write.mode("overwrite").parquet(
                    str(self.folder(season))
                )
            self.mark_finished(season)
        log.info("Loaded seasons %s into %s.", list(seasons), self.root)

    def read(
        self, seasons: Iterable[int] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the completed partitions, optionally limited to ``seasons``. Other partitions are not scanned.

        Partitions are unioned by column name. If no ``schema`` is given, their schemas are
        merged.
        """
        spark = self.root.spark
        completed_seasons = self.finished()
        selected_seasons = sorted(
            completed_seasons if seasons is None else completed_seasons & set(seasons)
        )
        if not selected_seasons:
            if schema is None:
                raise FileNotFoundError(
                    f"None of the requested seasons is stored in {self.root}."
                )
            return create_small_df(spark, [], schema)
        reader = (
            spark.read.option("mergeSchema", True)
            if schema is None
            else spark.read.schema(schema)
        )
        df = reader.option("basePath", str(self.root)).parquet(
            *(str(self.folder(season)) for season in selected_seasons)
        )
        return df if schema is None else df.select(*schema.names)

    def mark_finished(self, season: int) -> None:
        """Write the completion marker for a season."""
        (self.folder(season) / COMPLETION_MARKER).touch()
