"""Data quality audits for source coverage and ID crosswalk matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.columns import union_with_source
from yardline.plans import feeds

# 2^14 registers give the HyperLogLog sketch a standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_table_coverage(
    df: DataFrame, id_column: str, season_column: str | None
) -> DataFrame:
    """Return a single row with the table's row count, distinct player count and list of seasons."""
    counts = df.selectExpr(
        "count(*) AS row_count", f"count(DISTINCT {id_column}) AS player_count"
    )
    if season_column is None:
        return counts.withColumn("seasons", F.array().cast("array<int>"))
    return counts.withColumn(
        "seasons", df.select(F.array_sort(F.collect_set(season_column))).scalar()
    )


def audit_snap_crosswalk(snap_reports: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Count the regular-season snap reports that map to zero, one or multiple players in each season."""
    report_counts = (
        feeds.filter_regular_season(snap_reports, "game_type")
        .groupBy(F.col("pfr_player_id").alias("pfr_id"), "season")
        .agg(F.count("*").alias("reports"))
    )
    player_counts = (
        feeds.build_id_crosswalk(player_ids)
        .groupBy("pfr_id")
        .agg(F.count("*").alias("players"))
    )
    is_unmapped = "pfr_id IS NOT NULL AND players IS NULL"
    outcomes = {
        "null_id": "pfr_id IS NULL",
        "unmapped": is_unmapped,
        "mapped": "players = 1",
        "ambiguous": "players > 1",
    }
    return (
        report_counts.join(player_counts, "pfr_id", "left")
        .groupBy("season")
        .agg(
            F.sum("reports").alias("report_count"),
            *(
                F.expr(f"sum(IF({condition}, reports, 0)) AS {outcome}")
                for outcome, condition in outcomes.items()
            ),
            F.expr(f"count_if({is_unmapped}) AS unmapped_ids"),
        )
    )


def approximate_player_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and approximate distinct player counts per source, by season and overall.

    Each source must have the columns ``id`` and ``season``. The overall count merges the per-season
    HyperLogLog sketches, so each source is scanned only once.
    """
    sketch = F.expr(
        f"hll_sketch_agg(IF(id IS NULL, NULL, xxhash64(id)), {_SKETCH_BITS}) AS players"
    )
    per_season = (
        union_with_source(sources, "source")
        .groupBy("source", "season")
        .agg(F.count("*").alias("rows"), sketch)
    )
    return (
        per_season.selectExpr("*", "explode(array(string(season), 'all')) AS period")
        .groupBy("source", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("approx_players"),
        )
    )
