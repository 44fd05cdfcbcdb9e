"""Summary tables for the exploratory charts, each computed from the exploration panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.football import PLAYER_SEASON_KEY, POINTS_COLUMN
from yardline.functions.age import round_age
from yardline.operators import profile
from yardline.operators.columns import get_available_columns, select_available
from yardline.operators.distribution import compute_distribution
from yardline.operators.ranking import top_k
from yardline.operators.timeline import EntityWindow
from yardline.plans.panel import with_wopr
from yardline.session import materialize

# Columns in the wide receiver correlation matrix.
RECEIVER_MEASURES = """
    fantasy_points_ppr ppr_next targets receptions receiving_yards receiving_tds
    target_share air_yards_share wopr age_at_season
""".split()


def count_panel_rows(panel: DataFrame) -> DataFrame:
    """Count the panel's rows per season and per position."""
    return profile.value_counts(panel, ["season", "position"])


def get_top_null_columns(panel: DataFrame, count: int = 15) -> DataFrame:
    """Return the columns with the highest null rate, excluding those with no nulls."""
    return profile.null_profile(panel).filter(
        (F.col("null_count") > 0) & (F.col("null_rank") <= count)
    )


def compute_points_histogram(panel: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of season points for each position."""
    return profile.histogram(panel, "position", POINTS_COLUMN, bins)


def compute_age_curves(
    panel: DataFrame, min_age: int = 21, max_age: int = 36
) -> DataFrame:
    """Compute median season points per position and age. The median is null if all points are null."""
    return _aggregate_points_by_age(panel, min_age, max_age).select(
        "position", "age", "median_points"
    )


def compute_position_age_curve(
    panel: DataFrame,
    position: str = "RB",
    min_age: int = 21,
    max_age: int = 33,
    min_seasons: int = 5,
) -> DataFrame:
    """Compute median points by age for one position, keeping ages with at least ``min_seasons`` observations."""
    age_stats = _aggregate_points_by_age(
        panel.filter(F.col("position") == position), min_age, max_age
    )
    qualifying_ages = age_stats.filter(F.col("value_count") >= min_seasons)
    return qualifying_ages.selectExpr(
        "age", "value_count AS season_count", "median_points"
    )


def _aggregate_points_by_age(panel: DataFrame, min_age: int, max_age: int) -> DataFrame:
    points_with_age = panel.select(
        "position", round_age(F.col("age_at_season")).alias("age"), POINTS_COLUMN
    )
    in_range_df = materialize(
        points_with_age.filter(F.col("age").between(min_age, max_age))
    )
    return compute_distribution(
        in_range_df, ["position", "age"], POINTS_COLUMN, {"median_points": 0.5}
    )


def build_season_pairs(panel: DataFrame) -> DataFrame:
    """Add the points from each player's next row as ``ppr_next``, dropping rows with null current or next points."""
    return panel.withColumn(
        "ppr_next", EntityWindow(*PLAYER_SEASON_KEY).following(POINTS_COLUMN)
    ).dropna(subset=[POINTS_COLUMN, "ppr_next"])


def compute_year_over_year_correlation(panel: DataFrame) -> DataFrame:
    """Compute the correlation between current and next-season points for each position."""
    return profile.group_correlation(
        build_season_pairs(panel), ["position"], POINTS_COLUMN, "ppr_next"
    )


def compute_receiver_correlations(panel: DataFrame) -> DataFrame:
    """Compute the correlation matrix of production, usage, age and next-season points for wide receivers."""
    receivers = with_wopr(build_season_pairs(panel).filter("position = 'WR'"))
    return profile.correlation_matrix(
        receivers, get_available_columns(receivers, RECEIVER_MEASURES)
    )


def compute_target_share_correlation(panel: DataFrame) -> DataFrame:
    """Compute the correlation between target share and next-season points for wide receivers and tight ends."""
    pass_catchers = build_season_pairs(panel).filter("position IN ('WR', 'TE')")
    return profile.group_correlation(
        pass_catchers, ["position"], "target_share", "ppr_next"
    )


def get_top_scorers(panel: DataFrame, season: int = 2023, count: int = 20) -> DataFrame:
    """Return the highest-scoring players in the given season."""
    output_columns = [
        "player_id",
        "full_name",
        "position",
        POINTS_COLUMN,
        "target_share",
        "age_at_season",
    ]
    scorers = select_available(panel.filter(F.col("season") == season), output_columns)
    ranked_df = top_k(
        scorers, [F.desc_nulls_last(POINTS_COLUMN), "player_id"], count, "points_rank"
    )
    return ranked_df.select("points_rank", *scorers.columns)
