"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path
lengths roughly halve in each iteration, the edge count never grows, and no step collects a node's
neighbours in a single task.

Driver memory does not grow with the number of edges or iterations. Broadcasts stay on the driver
until garbage collected, so only small edge sets are broadcast. Each step is written to Parquet
because a Spark checkpoint retains its plan's size estimate, whose digit count doubles with every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.joins import DISABLE_AUTO_BROADCAST_CONF, join_dimension
from yardline.session import get_checkpoint_dir, spark_settings
from yardline.sources.paths import TempDirectory, StoragePath

SMALL_GRAPH_MAX_EDGES = 20_000


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to the minimum node of its ``component``. Minimum nodes are omitted."""
    oriented_df = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with spark_settings(df.sparkSession, DISABLE_AUTO_BROADCAST_CONF):
        edges, temp_dir = _checkpoint_edges(oriented_df.filter("high > low").distinct())
        while True:
            edge_count, unconverged_count = _compute_convergence_stats(edges)
            if not unconverged_count:
                return edges.toDF("node", "component")
            size_hint = edge_count if edge_count <= SMALL_GRAPH_MAX_EDGES else None
            for step in (_large_star, _small_star):
                edges, temp_dir = _checkpoint_edges(
                    step(edges, size_hint), replacing=temp_dir
                )


def _checkpoint_edges(
    edges: DataFrame, replacing: TempDirectory | None = None
) -> tuple[DataFrame, TempDirectory]:
    """Write edges to a new temp directory, delete ``replacing``, and return the reloaded edges and new directory."""
    spark = edges.sparkSession
    temp_dir = StoragePath(spark, get_checkpoint_dir(spark)).make_scratch_folder(
        "links-"
    )
    path = str(temp_dir.path / "rows")
    edges.write.parquet(path)
    if replacing:
        replacing.remove()
    return spark.read.schema(edges.schema).parquet(path), temp_dir


def _compute_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes, which have a lower neighbour and a degree above 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("downward").alias("downward"), F.count("*").alias("degree")
    )
    return tuple(
        degrees.selectExpr(
            "coalesce(sum(downward), 0)", "count_if(downward > 0 AND degree > 1)"
        ).first()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, size_hint: int | None) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if it has one."""
    min_neighbours = _find_min_neighbours(edges).toDF("low", "lowest")
    joined_df = join_dimension(
        edges, min_neighbours, ["low"], ["high"], dimension_rows=size_hint
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, size_hint: int | None) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined_df = join_dimension(
        edges,
        _find_min_neighbours(edges),
        ["high"],
        ["low"],
        "inner",
        dimension_rows=size_hint,
    )
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
