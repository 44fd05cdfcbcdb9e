"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.sources.schemas import RAW_TABLE_SCHEMAS

# Disable automatic broadcast joins and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(name: str) -> str:
    """Return the path of the named raw table directory under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Register the raw tables present in the folder as DuckDB views and run the query."""
    with duckdb.connect() as connection:
        for table in RAW_TABLE_SCHEMAS:
            if (path := Path(folder, f"{table}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual_table = actual.toArrow()
    assert [(field.name, _type_name(field.type)) for field in actual_table.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under the folder, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_broadcast_sizes() -> Iterator[list[int]]:
    """Record the row count of every DataFrame passed to F.broadcast within the block."""
    sizes, original_broadcast = [], F.broadcast
    with patch.object(
        F, "broadcast", lambda df: sizes.append(df.count()) or original_broadcast(df)
    ):
        yield sizes


@contextmanager
def capture_stage_task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Record the task count of each stage run within the block. The list is only populated on exit."""
    sc, task_counts = spark.sparkContext, []
    tracker = sc.statusTracker()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    start_stage_id = run_marker_stage()
    yield task_counts
    task_counts += [
        stage.numTasks
        for stage in map(
            tracker.getStageInfo, range(start_stage_id + 1, run_marker_stage())
        )
        if stage
    ]


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list of {_type_name(arrow_type.value_type)}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-floating-point columns first, so that rounding error cannot change the order."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: _sort_key([row[i] for i in sort_indices]))


def _sort_key(row) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected
