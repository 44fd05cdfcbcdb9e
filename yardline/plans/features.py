"""Build player-season features and the labels derived from future scoring."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.football import (
    MIN_GAMES,
    PLAYER_SEASON_KEY,
    POINTS_COLUMN,
    SKILL_POSITIONS,
)
from yardline.functions.age import age_discount
from yardline.functions.numeric import to_indicator, zero_if_null
from yardline.operators.columns import (
    get_available_columns,
    one_hot_encode,
    select_available,
)
from yardline.operators.timeline import EntityWindow

LABEL = "dynasty_value"
IDENTITY_COLUMNS = ("player_id", "full_name", "position", "season")

# Model features grouped by topic, in the model table's column order.
FEATURE_GROUPS = {
    "career": "is_rookie age_at_season ppr_pts_prev1 ppr_pts_prev2".split(),
    "scoring": "fantasy_points_ppr ppr_per_game td_rate".split(),
    "usage": "target_share air_yards_share wopr targets_per_game carries_per_game avg_snap_pct".split(),
    "efficiency": "receiving_epa rushing_epa passing_epa racr".split(),
    "injury": "games_missed_prev1 career_games_missed_rate ir_flag_prev1".split(),
    "draft": "draft_pick draft_round age_at_draft is_undrafted".split(),
    "combine": "combine_forty combine_weight combine_height combine_vertical combine_bench".split(),
    "college": """college_rec_yards college_rec_tds college_targets college_rush_yards college_rush_tds
        college_dominator_rate college_years
        college_pass_yards college_pass_tds college_pass_ints college_pass_atts""".split(),
    "position": "pos_qb pos_rb pos_wr pos_te".split(),
}
FEATURES = tuple(feature for group in FEATURE_GROUPS.values() for feature in group)

# Label components and look-ahead columns. Using any of them as a feature would cause target leakage.
LEAKAGE_COLUMNS = (
    LABEL,
    "ppr_pts_next",
    "ppr_pts_next2",
    "games_next",
    "games_next2",
    "age_discount",
)

# Weights of the next two seasons in the label. The second is a better indicator of long-term ability.
NEXT_SEASON_WEIGHT = 0.4
SECOND_SEASON_WEIGHT = 0.6

TOUCHDOWNS = ("receiving_tds", "rushing_tds", "passing_tds")
PER_GAME_RATES = {
    "targets": "targets_per_game",
    "carries": "carries_per_game",
    POINTS_COLUMN: "ppr_per_game",
}


def model_table(panel: DataFrame) -> DataFrame:
    """Build the labelled training table. Unlabelled rows still supply lag and lead values before being dropped."""
    return select_labelled_rows(with_labels(with_features(panel)))


def select_labelled_rows(df: DataFrame) -> DataFrame:
    """Select model columns for rows with a next season, label and age. The label falls back to ``ppr_pts_next``."""
    label_column = LABEL if LABEL in df.columns else "ppr_pts_next"
    labelled_df = df.filter(
        f"has_next_season AND {label_column} IS NOT NULL AND age_at_season IS NOT NULL"
    )
    return select_available(
        labelled_df,
        [*IDENTITY_COLUMNS, LABEL, "ppr_pts_next", "age_discount", *FEATURES],
    )


def select_latest_season_rows(panel: DataFrame) -> DataFrame:
    """Return the latest season's feature rows for inference, excluding players with a null age."""
    return (
        with_features(panel)
        .filter(F.col("season") == max_season_subquery(panel))
        .filter("age_at_season IS NOT NULL")
    )


def max_season_subquery(df: DataFrame) -> Column:
    """Return the maximum season as a scalar subquery."""
    return df.select(F.max("season")).scalar()


def with_features(panel: DataFrame) -> DataFrame:
    """Add all derived features."""
    return with_usage(with_history(panel))


def with_history(panel: DataFrame) -> DataFrame:
    """Add the rookie flag, lagged points and injury history. Missing history defaults to 0.

    A rookie season is the draft year or, in a panel without draft data, the player's first row.
    """
    player_window = EntityWindow(*PLAYER_SEASON_KEY)
    columns = panel.columns
    is_rookie = (
        F.expr("season = draft_season")
        if "draft_season" in columns
        else player_window.is_first()
    )
    games_missed = (
        F.col("games_missed") if "games_missed" in columns else F.expr("bigint(NULL)")
    )
    ir_flag = F.col("ir_flag") if "ir_flag" in columns else F.expr("int(NULL)")
    return panel.withColumns(
        {
            "is_rookie": to_indicator(is_rookie),
            "ppr_pts_prev1": zero_if_null(player_window.previous(POINTS_COLUMN)),
            "ppr_pts_prev2": zero_if_null(player_window.previous(POINTS_COLUMN, 2)),
            "games_missed_prev1": zero_if_null(player_window.previous(games_missed)),
            "ir_flag_prev1": zero_if_null(player_window.previous(ir_flag)),
            "career_games_missed_rate": zero_if_null(
                player_window.earlier_mean(games_missed)
            ),
        }
    )


def with_usage(panel: DataFrame) -> DataFrame:
    """Add per-game rates (null if no games were played) and one-hot encode the skill positions."""
    touchdowns_expr = (
        " + ".join(
            f"coalesce({name}, 0)" for name in get_available_columns(panel, TOUCHDOWNS)
        )
        or "0D"
    )
    totals = {
        "td_rate": touchdowns_expr,
        **{
            PER_GAME_RATES[name]: name
            for name in get_available_columns(panel, PER_GAME_RATES)
        },
    }
    rates_df = panel.withColumns(
        {rate: F.expr(f"try_divide({total}, games)") for rate, total in totals.items()}
    )
    return one_hot_encode(rates_df, "position", SKILL_POSITIONS, "pos_")


def with_labels(panel: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Add the label (weighted, age-discounted points from the player's next two rows) and ``has_next_season``.

    If a career ends after one more season, the label uses that season alone. The panel's last two seasons
    are right-censored (a career ending looks the same as the data ending), so ``has_next_season`` is false.
    """
    player_window = EntityWindow(*PLAYER_SEASON_KEY)
    lead_df = panel.withColumns(
        {
            "ppr_pts_next": player_window.following(POINTS_COLUMN),
            "games_next": player_window.following("games"),
            "ppr_pts_next2": player_window.following(POINTS_COLUMN, 2),
            "games_next2": player_window.following("games", 2),
            "age_discount": (
                age_discount(F.col("age_at_season"))
                if "age_at_season" in panel.columns
                else F.lit(1.0)
            ),
        }
    )
    next_season_points = F.when(F.col("games_next") >= min_games, F.col("ppr_pts_next"))
    second_season_points = F.when(
        F.col("games_next2") >= min_games, F.col("ppr_pts_next2")
    )
    flagged_df = lead_df.withColumn(
        "has_next_season",
        next_season_points.isNotNull()
        & (F.col("season") + 2 <= max_season_subquery(panel)),
    )
    weighted_points = (
        NEXT_SEASON_WEIGHT * next_season_points
        + SECOND_SEASON_WEIGHT * second_season_points
    )
    points = F.coalesce(
        weighted_points, F.when(F.col("has_next_season"), next_season_points)
    )
    return flagged_df.withColumn(LABEL, points * F.col("age_discount"))


def build_multi_year_targets(
    seasons: DataFrame, horizons: Iterable[int] = (2, 3)
) -> DataFrame:
    """Sum points over each horizon of future calendar seasons, returning null if it extends past the data."""
    player_window = EntityWindow(*PLAYER_SEASON_KEY)
    max_season = max_season_subquery(seasons)
    target_names = {years: f"points_{years}y" for years in horizons}
    totals_df = seasons.withColumns(
        {
            name: zero_if_null(player_window.sum_ahead(POINTS_COLUMN, years))
            for years, name in target_names.items()
        }
    )
    target_exprs = (
        F.when(F.col("season") + years <= max_season, F.col(name)).alias(name)
        for years, name in target_names.items()
    )
    return totals_df.filter(F.col("games") >= MIN_GAMES).select(
        *PLAYER_SEASON_KEY, *target_exprs
    )
