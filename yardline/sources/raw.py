"""Readers for the raw tables. Downstream, missing numeric values are always null, never NaN."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType, TimestampNTZType

from yardline.operators.columns import (
    get_missing_columns,
    get_available_columns,
    coerce_numeric,
    select_available,
    union_by_name,
    replace_nan_with_null,
)
from yardline.operators.ranking import with_rank
from yardline.session import log
from yardline.sources.paths import StoragePath
from yardline.sources.payloads import HTTP_OK
from yardline.sources.schemas import (
    MISSING_COLUMN_DEFAULTS,
    RAW_TABLE_SCHEMAS,
    RESPONSE_TABLES,
)

# Default Parquet row group size. A row group is the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


class RawTables:
    """Reader for a directory with one Parquet dataset per raw table, each named ``<table>.parquet``.

    A table of JSON responses may instead be a ``<table>`` directory with one file per response.
    Missing columns are omitted, except ``required`` ones, which log a warning and are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        required: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self._root = StoragePath(spark, folder)
        self._required = required or {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        df = self.as_stored(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = table in RESPONSE_TABLES and not self._is_spread(
            table, num_cores
        )
        return df.repartition(num_cores, "payload_id") if needs_repartition else df

    def as_stored(self, table: str) -> DataFrame:
        """Return the table without repartitioning, for callers that read several subsets concurrently."""
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def _is_spread(self, table: str, num_cores: int) -> bool:
        """Return whether the table is large, or none of its Parquet files exceeds twice the mean bytes per core.

        JSON compresses so well that one row group can be expensive to parse, but shuffling it costs just as much.
        """
        path = self._path(table)
        total_bytes = path.size()
        if total_bytes >= num_cores * _ROW_GROUP_BYTES:
            return True
        return not self._is_files(table) and all(
            size * num_cores <= 2 * total_bytes for size in path.file_sizes()
        )

    def _is_files(self, table: str) -> bool:
        return table in RESPONSE_TABLES and (self._root / table).exists()

    def _path(self, table: str) -> StoragePath:
        return self._root / (table if self._is_files(table) else f"{table}.parquet")

    def _open(self, table: str) -> DataFrame:
        schema = get_declared_schema(table)
        path = str(self._path(table))
        if self._is_files(table):
            return read_response_files(self.spark, path, schema)
        df = read_with_schema(self.spark, path, schema)
        if missing := get_missing_columns(df, self._required.get(table, ())):
            log.warning("%s lacks the required columns %s.", table, ", ".join(missing))
        return df.withColumns(
            {name: F.lit(None).cast(schema[name].dataType) for name in missing}
        )


def get_declared_schema(table: str) -> StructType:
    """Return the declared schema of a raw table.

    Spark's Parquet reader applies ``MISSING_COLUMN_DEFAULTS`` per file, including in streaming reads.
    """
    schema = StructType.fromDDL(RAW_TABLE_SCHEMAS[table])
    for name, value in MISSING_COLUMN_DEFAULTS.get(table, {}).items():
        schema[name].metadata = {"EXISTS_DEFAULT": f"'{value}'"}
    return schema


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, files: Sequence[str] = ()
) -> DataFrame:
    """Read the declared columns present in at least one file, in their declared order and types.

    A column missing from every file is omitted rather than read as null, so downstream steps can
    detect its absence. A column stored as another type is cast, with invalid values becoming null.
    If schema merging fails, ``files`` is recursively split in half until each subset has compatible types.
    """
    paths, options = (files, {"basePath": path}) if files else ([path], {})
    try:
        stored_fields = {
            field.name: field
            for field in spark.read.options(mergeSchema=True, **options)
            .parquet(*paths)
            .schema
        }
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        files = sorted(
            map(unquote, spark.read.schema(schema).parquet(*paths).inputFiles())
        )
        halves = files[: len(files) // 2], files[len(files) // 2 :]
        return select_available(
            union_by_name(
                read_with_schema(spark, path, schema, half) for half in halves
            ),
            schema.names,
        )
    declared_fields = [field for field in schema if field.name in stored_fields]
    drifted_fields = [
        field
        for field in declared_fields
        if field.dataType != stored_fields[field.name].dataType
        and not isinstance(field.dataType, TimestampNTZType)
    ]
    read_schema = StructType(
        [
            stored_fields[field.name] if field in drifted_fields else field
            for field in declared_fields
        ]
    )
    numeric_columns = [
        field.name
        for field in drifted_fields
        if isinstance(field.dataType, NumericType)
    ]
    df = coerce_numeric(
        spark.read.schema(read_schema).options(**options).parquet(*paths),
        numeric_columns,
    )
    return df.withColumns(
        {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in drifted_fields
        }
    )


def read_response_files(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read one response per file into a payload table, assigning ``payload_id`` in modification time order.

    Request parameters come from partition directories such as ``college_season=2020/category=rushing``.
    The HTTP status defaults to 200 unless a directory such as ``http_status=429`` specifies it.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    ranked_df = with_rank(
        files_df.select("path", "modificationTime"),
        ["modificationTime", "path"],
        "payload_id",
    )
    columns = {
        field.name: F.nullif(
            F.regexp_extract("path", f"/{field.name}=([^/]+)/", 1), F.lit("")
        ).try_cast(field.dataType)
        for field in schema
    }
    columns |= {
        "payload_id": F.col("payload_id"),
        "payload": F.col("content").cast("string"),
        "fetched_at": F.expr(
            "timestampadd(MILLISECOND, unix_millis(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
        ),
    }
    responses_df = ranked_df.join(files_df.select("path", "content"), "path")
    payloads_df = responses_df.select(
        *(columns[name].alias(name) for name in schema.names)
    )
    return payloads_df.fillna(
        HTTP_OK, get_available_columns(payloads_df, ["http_status"])
    )


def stream_raw(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a raw table's Parquet files as they arrive in ``folder``.

    ``maxFileAge`` is raised because Spark otherwise skips files a week older than the latest, such as restored files.
    """
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return replace_nan_with_null(
        spark.readStream.schema(get_declared_schema(table))
        .options(**options)
        .parquet(folder)
    )


def get_distinct_seasons(df: DataFrame, column: str = "season") -> list[int]:
    """Return the distinct non-null seasons in ascending order."""
    return sorted(
        season for (season,) in df.select(column).dropna().distinct().collect()
    )
