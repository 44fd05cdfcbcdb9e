"""Data quality rules and checks for the sources and the model table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.football import PLAYER_SEASON_KEY, REGULAR_SEASON, SKILL_POSITIONS
from yardline.functions.text import contains_any, split_list
from yardline.operators.columns import select_available, union_by_name
from yardline.operators.ranking import top_k
from yardline.operators.rules import ANY_MATCHES, QualityRule, check_rules
from yardline.plans.features import IDENTITY_COLUMNS, LABEL

# Default season and draft class to validate. The row count thresholds below assume one of each.
CHECKED_SEASON = 2023
CHECKED_DRAFT_CLASS = 2022

# Raw columns required to build the sources and evaluate their rules.
REQUIRED_RAW_COLUMNS = {
    "seasonal_stats": ("player_id", "season", "season_type", "fantasy_points_ppr"),
    "weekly_stats": (
        "player_id",
        "season",
        "week",
        "season_type",
        "fantasy_points_ppr",
    ),
    "snap_reports": ("pfr_player_id", "season", "game_type", "offense_pct"),
    "player_ids": ("gsis_id", "sleeper_id", "pfr_id", "position", "birthdate"),
    "player_payloads": ("payload_id", "fetched_at", "payload"),
    "draft_picks": ("gsis_id", "season", "pick", "round", "age", "cfb_player_id"),
    "combine_results": ("season", "player_name", "forty", "wt"),
    "injury_reports": ("gsis_id", "season", "report_status"),
    "college_payloads": ("payload_id", "college_season", "category", "payload"),
}

# Required columns for each source.
REQUIRED_COLUMNS = {
    "seasons": ("player_id", "season", "season_type", "fantasy_points_ppr"),
    "weekly_lines": ("player_id", "season", "week", "fantasy_points_ppr"),
    "snap_shares": ("player_id", "season", "avg_snap_pct"),
    "rosters": ("player_id", "position", "sleeper_id", "birth_date", "pfr_id"),
    "platform_players": ("sleeper_id", "full_name", "position", "fantasy_positions"),
    "draft_picks": ("player_id", "season", "pick", "round", "age", "cfb_player_id"),
    "combine_results": ("season", "player_name", "forty", "wt"),
    "injury_seasons": ("player_id", "season", "games_missed", "ir_flag"),
    "college_features": (
        "draft_season",
        "cfb_player_id",
        "college_rec_yards",
        "college_dominator_rate",
    ),
}

# Columns referenced by the model table rules.
MODEL_COLUMNS = (LABEL, "ppr_pts_next", "age_at_season", "is_rookie", "ppr_pts_prev1")

# A failure in any of these rules blocks training.
COMPLETENESS_RULES = (
    QualityRule("label_filled", f"{LABEL} IS NOT NULL"),
    QualityRule("next_points_filled", "ppr_pts_next IS NOT NULL"),
    QualityRule("age_filled", "age_at_season IS NOT NULL"),
)
# Prior-season points for a rookie indicate an incorrect draft year.
ROOKIE_RULE = QualityRule("rookie_lag_zero", "ppr_pts_prev1 = 0", among="is_rookie = 1")


def build_source_rules() -> dict[str, list[QualityRule]]:
    """Return the data quality rules keyed by source name."""
    return {
        "seasons": [
            QualityRule("seasonal_rows", passes="checked BETWEEN 51 AND 4999"),
            QualityRule("seasonal_regular", F.col("season_type") == REGULAR_SEASON),
        ],
        "weekly_lines": [QualityRule("weekly_rows", passes=ANY_MATCHES)],
        "snap_shares": [
            QualityRule("snap_rows", passes=ANY_MATCHES),
            QualityRule("snap_range", "avg_snap_pct BETWEEN 0 AND 1"),
        ],
        "rosters": [
            QualityRule("roster_rows", passes=ANY_MATCHES),
            QualityRule("roster_positions", F.col("position").isin(*SKILL_POSITIONS)),
        ],
        "platform_players": [
            QualityRule("platform_rows", passes="checked > 500"),
            QualityRule(
                "platform_positions",
                contains_any(split_list(F.col("fantasy_positions")), SKILL_POSITIONS),
            ),
            QualityRule("platform_name", "full_name RLIKE '(?i)hill'", ANY_MATCHES),
        ],
        "draft_picks": [
            QualityRule("draft_rows", passes="checked > 200"),
            QualityRule("pick_positive", "pick > 0"),
            QualityRule("round_range", "round BETWEEN 1 AND 7"),
            QualityRule(
                "draft_college_id",
                "cfb_player_id IS NOT NULL",
                "matched > 0.3 * checked",
            ),
        ],
        "combine_results": [
            QualityRule("combine_rows", passes=ANY_MATCHES),
            QualityRule("forty_present", "forty IS NOT NULL", ANY_MATCHES),
            QualityRule(
                "forty_range", "forty BETWEEN 4.0 AND 5.5", among="forty IS NOT NULL"
            ),
        ],
        "injury_seasons": [
            QualityRule("injury_rows", passes=ANY_MATCHES),
            QualityRule("missed_nonnegative", "games_missed >= 0"),
            QualityRule("ir_binary", "ir_flag IN (0, 1)"),
            QualityRule("ir_present", "ir_flag = 1", ANY_MATCHES),
        ],
        "college_features": [
            QualityRule("college_rows", passes=ANY_MATCHES),
            QualityRule("yards_nonnegative", "college_rec_yards >= 0"),
            QualityRule(
                "dominator_range",
                "college_dominator_rate BETWEEN 0 AND 1",
                among="college_dominator_rate IS NOT NULL",
            ),
        ],
    }


def check_sources(
    sources: Mapping[str, DataFrame],
    season: int = CHECKED_SEASON,
    draft_class: int = CHECKED_DRAFT_CLASS,
) -> DataFrame:
    """Run each source's quality rules, filtering to one season or draft class where applicable."""
    rules = build_source_rules()

    def filter_to_season(df: DataFrame) -> DataFrame:
        if "draft_season" in df.columns:
            return df.filter(F.col("draft_season") == draft_class)
        return df.filter(F.col("season") == season) if "season" in df.columns else df

    return union_by_name(
        check_rules(filter_to_season(df), rules[name], REQUIRED_COLUMNS[name], name)
        for name, df in sources.items()
    )


def check_model_table(model_table: DataFrame) -> DataFrame:
    """Validate the model table and return the rows checked, violation count and pass status per rule."""
    results = check_rules(
        model_table,
        [*COMPLETENESS_RULES, ROOKIE_RULE],
        MODEL_COLUMNS,
        "The model table",
    )
    return results.selectExpr(
        "rule", "checked", "checked - matched AS violations", "passed"
    )


def preview_rookies(model_table: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` rookies by player ID, with their main features and next-season points."""
    display_columns = [
        *IDENTITY_COLUMNS,
        "draft_pick",
        "age_at_draft",
        "college_rec_yards",
        "ppr_pts_next",
    ]
    return top_k(
        select_available(model_table.filter("is_rookie = 1"), display_columns),
        PLAYER_SEASON_KEY,
        count,
        "place",
    )


def count_rookie_prior_points(model_table: DataFrame) -> DataFrame:
    """Count rookie rows by prior-season points. The only expected points value is 0."""
    return (
        model_table.filter("is_rookie = 1")
        .groupBy("ppr_pts_prev1")
        .agg(F.count("*").alias("row_count"))
    )
