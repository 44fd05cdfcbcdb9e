"""Queries on weekly (per-game) player stats."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yardline.jobs.corrections import upsert_weekly_lines
from yardline.plans import weekly
from yardline.plans.views import SourceViews
from yardline.session import materialize_by_column, limit_partition_size
from yardline.sources.workspace import Workspace


def merge_weekly_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the on-time stat lines, upsert the late-arriving ones, and return the merged table."""
    stat_lines = SourceViews(spark, data_dir).weekly_lines
    workspace = Workspace.fresh(spark)
    with limit_partition_size(spark, stat_lines.count()):
        upsert_weekly_lines(workspace, stat_lines.filter(weekly.is_on_time()))
        return materialize_by_column(
            upsert_weekly_lines(workspace, stat_lines.filter(~weekly.is_on_time()))
        )


def weekly_snap_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean snap share per player-season from weekly stats, as a fallback for the snap reports."""
    return weekly.snap_shares(SourceViews(spark, data_dir).weekly_lines)


def weekly_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize week-to-week scoring variability for each player-season."""
    return weekly.summarize_latest_stat_lines(
        SourceViews(spark, data_dir).weekly_lines, weekly.compute_weekly_consistency
    )


def team_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team passing and rushing volume, and the player's share of it, for each player-season."""
    return weekly.summarize_latest_stat_lines(
        SourceViews(spark, data_dir).weekly_lines, weekly.compute_team_context
    )


def weekly_season_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player-seasons whose published total does not match their corrected weekly stats."""
    views = SourceViews(spark, data_dir)
    return weekly.summarize_latest_stat_lines(
        views.weekly_lines, partial(weekly.reconcile_season_points, views.seasons)
    )


def approx_weekly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of single-game points per position and season."""
    views = SourceViews(spark, data_dir)
    return weekly.approximate_quartiles(views.weekly_lines, views.rosters)
