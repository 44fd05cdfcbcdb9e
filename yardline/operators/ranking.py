"""Consecutive ranks starting at 1. ``order_by`` must define a total order, so end it with a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.session import materialize

SortOrder = Sequence[Column | str]


def with_rank(df: DataFrame, order_by: SortOrder, rank_col: str) -> DataFrame:
    """Add a global rank without moving all rows to a single partition.

    Rows are range-partitioned and sorted, then materialized to keep the partitioning stable.
    A row's rank is its position in its partition plus the sizes of all preceding partitions. Only
    the partition sizes, one row each, are shuffled to a single task and broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _serial",
        )
    )
    sizes_df = sorted_df.groupBy("_block").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_rank = F.sum("size").over(Window.orderBy("_block"))
    offsets_df = sizes_df.select(
        "_block", (last_rank - F.col("last_serial")).alias("_shift")
    )
    rank = (F.col("_serial") + F.col("_shift")).alias(rank_col)
    return sorted_df.join(F.broadcast(offsets_df), "_block").select(*df.columns, rank)


def top_k(df: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows with their rank. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank within the group.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
