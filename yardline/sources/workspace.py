"""Directory layout for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.session import create_temp_dir
from yardline.sources.paths import StoragePath
from yardline.sources.replaceable import ReplaceableTable
from yardline.sources.seasons import SeasonStore
from yardline.sources.tables import TableStore


class Workspace:
    """An output directory containing ``seasons``, ``snapshots``, ``merged``, ``tables``, ``reports`` and ``models``.

    Jobs write only to those subdirectories and leave the rest of the directory untouched.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.root = StoragePath(spark, folder)
        self.tables = TableStore(self.root / "tables", database)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Workspace:
        """Create an empty temporary workspace on shared cluster storage that lasts until the application exits."""
        return cls(spark, create_temp_dir(spark))

    def season_store(self, name: str, partition_column: str = "season") -> SeasonStore:
        """Return the season-partitioned store for a source."""
        return SeasonStore(self.root / "seasons" / name, partition_column)

    def snapshot(self, name: str, df: DataFrame, force: bool = False) -> DataFrame:
        """Return an unpartitioned snapshot, writing ``df`` only if forced or the snapshot is missing or incomplete."""
        table = self._snapshot(name)
        return table.read() if table.exists() and not force else table.replace(df)

    def has_snapshot(self, name: str) -> bool:
        """Return whether the snapshot has been fully written."""
        return self._snapshot(name).exists()

    def read_snapshot(self, name: str) -> DataFrame:
        """Read an existing snapshot."""
        return self._snapshot(name).read()

    def write_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite a report table and read it back."""
        return ReplaceableTable(self.root / "reports" / name).replace(report_df)

    def read_report(self, name: str) -> DataFrame:
        """Read an existing report table."""
        return ReplaceableTable(self.root / "reports" / name).read()

    def merged_folder(self, name: str) -> StoragePath:
        """Return the directory for a table updated incrementally from batches or a stream."""
        return self.root / "merged" / name

    def model_path(self, name: str) -> str:
        """Return the storage path for a fitted model."""
        return str(self.root / "models" / name)

    def _snapshot(self, name: str) -> ReplaceableTable:
        return ReplaceableTable(self.root / "snapshots" / name)
