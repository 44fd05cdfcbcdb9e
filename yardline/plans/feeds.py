"""Transform the league's raw feeds into the panel's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.football import (
    ABSENT_STATUSES,
    LONG_ABSENCE_GAMES,
    PLAYER_SEASON_KEY,
    REGULAR_SEASON,
    SKILL_POSITIONS,
)
from yardline.functions.numeric import to_indicator
from yardline.operators.columns import select_available
from yardline.operators.dedup import last_per_key
from yardline.operators.joins import FEW_ROWS, join_dimension
from yardline.session import materialize_by_column

# ID map columns retained in the roster.
ROSTER_COLUMNS = "row_id player_id sleeper_id pfr_id name position birth_date college height weight".split()

# Sort keys that order injury reports by recency; the last two are only tiebreakers.
_REPORT_ORDER = [
    "season",
    "week",
    "date_modified",
    "report_status",
    "report_primary_injury",
]


def filter_regular_season(df: DataFrame, column: str = "season_type") -> DataFrame:
    """Keep only regular-season rows."""
    return df.filter(F.col(column) == REGULAR_SEASON)


def rosters(player_ids: DataFrame) -> DataFrame:
    """Return the ID map's skill-position rows with the canonical ``player_id``. Players are not deduplicated."""
    renamed_df = player_ids.withColumnsRenamed(
        {"gsis_id": "player_id", "birthdate": "birth_date"}
    )
    skill_players = renamed_df.filter(
        F.col("player_id").isNotNull() & F.col("position").isin(*SKILL_POSITIONS)
    )
    return select_available(skill_players, ROSTER_COLUMNS)


def draft_picks(picks: DataFrame) -> DataFrame:
    """Return draft picks with ``gsis_id`` renamed to the canonical ``player_id``."""
    return picks.withColumnRenamed("gsis_id", "player_id")


def build_id_crosswalk(player_ids: DataFrame) -> DataFrame:
    """Return each distinct (pfr_id, player_id) pair with its source row count as ``listings``."""
    id_pairs = player_ids.filter(
        "pfr_id IS NOT NULL AND gsis_id IS NOT NULL"
    ).withColumnRenamed("gsis_id", "player_id")
    return id_pairs.groupBy("pfr_id", "player_id").agg(F.count("*").alias("listings"))


def snap_shares(
    snap_reports: DataFrame, player_ids: DataFrame, in_parts: bool = False
) -> DataFrame:
    """Compute each player's mean offensive snap share per regular season.

    The ID crosswalk is materialized first because hot key detection and every season's load reuse it.
    Set ``in_parts`` if the result is read in batches, such as by season, to also materialize the hot keys once.
    """
    crosswalk = materialize_by_column(build_id_crosswalk(player_ids))
    hot_keys = (
        materialize_by_column(
            crosswalk.groupBy("pfr_id").count().filter(f"count > {FEW_ROWS}")
        )
        if in_parts
        else None
    )
    return compute_mean_snap_share(
        merge_snap_totals(
            compute_partial_snap_totals(snap_reports, crosswalk, hot_keys)
        )
    ).drop("value_count")


def compute_partial_snap_totals(
    snap_reports: DataFrame, crosswalk: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Compute partial sums and counts of snap shares, attributed to every player mapped to the report's ID.

    Reports are pre-aggregated, so even a heavily skewed ID enters the join as one row per season.
    """
    totals = (
        filter_regular_season(snap_reports, "game_type")
        .groupBy(F.col("pfr_player_id").alias("pfr_id"), "season")
        .agg(
            F.sum("offense_pct").alias("pct_total"),
            F.count("offense_pct").alias("value_count"),
        )
    )
    return join_dimension(
        crosswalk, totals, ["pfr_id"], ["player_id"], "inner", key_counts=hot_keys
    ).selectExpr(
        *PLAYER_SEASON_KEY,
        "pct_total * listings AS pct_total",
        "value_count * listings AS value_count",
    )


def merge_snap_totals(totals: DataFrame) -> DataFrame:
    """Sum partial snap totals into one row per player and season."""
    return totals.groupBy(*PLAYER_SEASON_KEY).agg(
        *(F.sum(name).alias(name) for name in ("pct_total", "value_count"))
    )


def compute_mean_snap_share(totals: DataFrame) -> DataFrame:
    """Return the mean snap share and its value count from fully merged snap totals."""
    return totals.selectExpr(
        *PLAYER_SEASON_KEY,
        "value_count",
        "try_divide(pct_total, value_count) AS avg_snap_pct",
    )


def injury_seasons(injury_reports: DataFrame) -> DataFrame:
    """Compute games missed and a long-absence flag per player and season. Reports are not deduplicated by week."""
    return with_long_absence_flag(sum_missed_games(flag_missed_games(injury_reports)))


def flag_missed_games(injury_reports: DataFrame) -> DataFrame:
    """Map each regular-season report to a 0/1 missed-game flag. All reports count if ``game_type`` is absent."""
    reports = injury_reports.filter("gsis_id IS NOT NULL")
    if "game_type" in reports.columns:
        reports = filter_regular_season(reports, "game_type")
    missed_flag = to_indicator(F.col("report_status").isin(*ABSENT_STATUSES)).cast(
        "bigint"
    )
    return reports.select(
        F.col("gsis_id").alias("player_id"), "season", missed_flag.alias("games_missed")
    )


def sum_missed_games(missed_games: DataFrame) -> DataFrame:
    """Sum games missed per player and season."""
    return missed_games.groupBy(*PLAYER_SEASON_KEY).agg(
        F.sum("games_missed").alias("games_missed")
    )


def with_long_absence_flag(missed_games: DataFrame) -> DataFrame:
    """Add ``ir_flag``, inferred from games missed because reports do not include injured reserve status."""
    return missed_games.withColumn(
        "ir_flag", to_indicator(F.col("games_missed") >= LONG_ABSENCE_GAMES)
    )


def extract_injury_designations(injury_reports: DataFrame) -> DataFrame:
    """Return reports of any game type that have a player ID, with an ``is_out`` flag."""
    is_out = F.coalesce(F.col("report_status").isin(*ABSENT_STATUSES), F.lit(False))
    valid_reports = injury_reports.filter("gsis_id IS NOT NULL")
    return valid_reports.select(
        F.col("gsis_id").alias("player_id"), *_REPORT_ORDER, is_out.alias("is_out")
    )


def get_latest_designations(reports: DataFrame) -> DataFrame:
    """Return the latest injury designation for each player."""
    return last_per_key(reports, ["player_id"], _REPORT_ORDER)
