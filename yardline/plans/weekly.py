"""Deduplication, season-level aggregation and reconciliation of weekly stat lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.football import PLAYER_SEASON_KEY, POINTS_COLUMN
from yardline.operators.columns import has_required_columns
from yardline.operators.dedup import last_per_key
from yardline.operators.distribution import compute_weighted_quantiles
from yardline.operators.joins import join_dimension
from yardline.operators.profile import QUARTILES
from yardline.plans.links import deduplicate_by_key
from yardline.session import materialize, materialize_by_column, limit_partition_size

PLAYER_WEEK = [*PLAYER_SEASON_KEY, "week"]

# Published totals are rounded to hundredths of a point.
POINTS_TOLERANCE = 0.005

# Team offensive volume metrics, and the subset used to compute player opportunity shares.
TEAM_VOLUMES = ("targets", "carries", "passing_yards", "rushing_yards")
OPPORTUNITIES = ("targets", "carries")


def is_on_time() -> Column:
    """Return a predicate for stat lines loaded before the season's cutoff, 1 February of the following year."""
    return F.expr("date(loaded_at) < make_date(season + 1, 2, 1)")


def get_latest_stat_lines(stat_lines: DataFrame) -> DataFrame:
    """Return the latest loaded stat line per player-week, dropping null player IDs. On ties, keep the row that sorts last."""
    return last_per_key(
        stat_lines.filter("player_id IS NOT NULL"), PLAYER_WEEK, ["loaded_at"]
    )


def summarize_latest_stat_lines(
    stat_lines: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize a summary of the latest stat lines. Deduplication sorts every row, so partition size is limited."""
    with limit_partition_size(stat_lines.sparkSession, stat_lines.count()):
        return materialize_by_column(summarize(get_latest_stat_lines(stat_lines)))


def snap_shares(stat_lines: DataFrame) -> DataFrame:
    """Compute mean snap share per player and season. The result is empty if ``snap_pct`` is missing or all null."""
    if not has_required_columns("weekly snap shares", stat_lines, ["snap_pct"]):
        stat_lines = stat_lines.selectExpr("*", "double(NULL) AS snap_pct")
    valid_lines = stat_lines.filter("player_id IS NOT NULL AND snap_pct IS NOT NULL")
    return valid_lines.groupBy(*PLAYER_SEASON_KEY).agg(
        F.avg("snap_pct").alias("avg_snap_pct")
    )


def compute_weekly_consistency(latest_lines: DataFrame) -> DataFrame:
    """Compute summary statistics of weekly points per player and season.

    Each group has one deduplicated row per week, so its exact median fits in a task's memory,
    and shuffling the rows is cheaper than shuffling partial median aggregates.
    """
    return (
        latest_lines.filter(F.col(POINTS_COLUMN).isNotNull())
        .repartition(*PLAYER_SEASON_KEY)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("weeks"),
            F.avg(POINTS_COLUMN).alias("mean_points"),
            F.stddev_samp(POINTS_COLUMN).alias("std_points"),
            F.min(POINTS_COLUMN).alias("min_points"),
            F.median(POINTS_COLUMN).alias("median_points"),
            F.max(POINTS_COLUMN).alias("max_points"),
        )
    )


def compute_team_context(latest_lines: DataFrame) -> DataFrame:
    """Compute each player-season's team, its offensive volume per game, and the player's opportunity shares.

    A traded player is assigned to the team they played the most weeks for, with ties going to the later team.
    Rows with a null team are dropped. A share is null if the team total is zero.
    """
    stat_lines = latest_lines.selectExpr(
        *PLAYER_WEEK, "recent_team AS team", *TEAM_VOLUMES
    ).filter("team IS NOT NULL")
    stat_lines = materialize(stat_lines.fillna(0, TEAM_VOLUMES))
    team_totals = stat_lines.groupBy("season", "team").agg(
        F.count_distinct("week").alias("team_games"),
        *(F.sum(metric).alias(f"team_{metric}") for metric in TEAM_VOLUMES),
    )
    stints = stat_lines.groupBy(*PLAYER_SEASON_KEY, "team").agg(
        F.count("*").alias("weeks"),
        F.max("week").alias("last_week"),
        *(F.sum(metric).alias(metric) for metric in OPPORTUNITIES),
    )
    longest_stints = last_per_key(stints, PLAYER_SEASON_KEY, ["weeks", "last_week"])
    return join_dimension(
        longest_stints, team_totals, ["season", "team"], ["player_id"], "inner"
    ).selectExpr(
        *PLAYER_SEASON_KEY,
        "team",
        "weeks",
        "team_games",
        *(
            f"team_{metric} / team_games AS team_{metric}_per_game"
            for metric in TEAM_VOLUMES
        ),
        *(
            f"try_divide({metric}, team_{metric}) AS share_of_{metric}"
            for metric in OPPORTUNITIES
        ),
    )


def reconcile_season_points(seasons: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Return player-seasons whose published points and summed weekly points differ or exist on only one side."""
    published_totals = seasons.selectExpr(
        *PLAYER_SEASON_KEY, f"{POINTS_COLUMN} AS season_points", "true AS published"
    )
    computed_totals = latest_lines.groupBy(*PLAYER_SEASON_KEY).agg(
        F.count("*").alias("weeks"), F.sum(POINTS_COLUMN).alias("weekly_points")
    )
    finding_expr = f"""CASE
        WHEN published IS NULL THEN 'only_weekly'
        WHEN weeks IS NULL THEN 'only_seasonal'
        WHEN isnull(season_points) != isnull(weekly_points)
          OR abs(season_points - weekly_points) > {POINTS_TOLERANCE}D THEN 'differs'
    END AS finding"""
    return (
        published_totals.join(computed_totals, PLAYER_SEASON_KEY, "full")
        .selectExpr(
            *PLAYER_SEASON_KEY,
            finding_expr,
            "coalesce(weeks, 0) AS weeks",
            "season_points",
            "weekly_points",
        )
        .filter("finding IS NOT NULL")
    )


def approximate_quartiles(stat_lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute approximate quartiles of single-game points per position and season.

    The feed is scanned once and pre-aggregated into counts, so any number of exact duplicates collapses to one row.
    """
    point_counts = materialize_by_column(
        stat_lines.filter(F.col(POINTS_COLUMN).isNotNull())
        .groupBy(*PLAYER_SEASON_KEY, POINTS_COLUMN)
        .count()
    )
    counts_with_position = join_dimension(
        point_counts,
        deduplicate_by_key(rosters, "player_id", ["position"]),
        ["player_id"],
        ["season", POINTS_COLUMN],
    )
    return compute_weighted_quantiles(
        counts_with_position.fillna("unknown", ["position"]),
        ["position", "season"],
        POINTS_COLUMN,
        QUARTILES,
    )
