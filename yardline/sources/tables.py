"""Named tables that expose job outputs to downstream jobs and SQL users."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from yardline.sources.paths import StoragePath
from yardline.sources.replaceable import ReplaceableTable

WRITE_MODES = ("replace", "append", "fail")


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table in 'fail' mode."""


class TableStore:
    """Parquet tables under one root directory. A failed write leaves the table unchanged.

    If ``database`` is set, every table that is written or read is also registered there as an external
    table. Otherwise, nothing is left in the catalog.
    """

    def __init__(self, root: StoragePath, database: str | None = None):
        self._root = root
        self._spark = root.spark
        self._database = database
        self._registered: dict[str, str] = {}

    def exists(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return self._table(name).exists()

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "replace",
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write the table and read it back. If it exists, replace, append or fail according to ``mode``.

        ``check`` validates replacement data after it is written, and can reject it by raising.
        """
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}."
            )
        table = self._table(name)
        if mode == "replace" or not table.exists():
            stored_df = table.replace(df, check)
        elif mode == "append":
            schema = table.read().schema
            if set(df.columns) != set(schema.names):
                raise ValueError(
                    f"Table {name} has the columns {schema.names}, not {df.columns}."
                )
            df.to(schema).write.mode("append").parquet(str(table.folder()))
            stored_df = table.read()
        else:
            raise TableExistsError(f"Table {name} exists already.")
        self._register(name)
        return stored_df

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        df = self._table(name).read()
        self._register(name)
        return df

    def _table(self, name: str) -> ReplaceableTable:
        return ReplaceableTable(self._root / name)

    def _register(self, name: str) -> None:
        if self._database is None:
            return
        qualified_name = f"`{self._database}`.`{name}`"
        location = str(self._table(name).folder())
        catalog = self._spark.catalog
        if self._registered.get(name) == location:
            catalog.refreshTable(qualified_name)
            return
        self._spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self._database, str(self._root)],
        )
        # Dropping a managed table would delete its files. If a non-external table has this name, createTable fails.
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType == "EXTERNAL"
        ):
            self._spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(qualified_name, location, "parquet")
        self._registered[name] = location
