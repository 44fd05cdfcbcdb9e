"""Build the player-season panel. Each source is first reduced to one row per join key to prevent fan-out."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.football import MIN_GAMES, PLAYER_SEASON_KEY, SKILL_POSITIONS
from yardline.functions.age import age_at_season
from yardline.functions.numeric import to_indicator
from yardline.functions.text import format_numeric_id
from yardline.operators.columns import (
    has_required_columns,
    coerce_numeric,
    coalesce_columns,
    select_available,
)
from yardline.operators.joins import join_dimension
from yardline.plans import links
from yardline.session import materialize_by_column

# Season measures, followed by the columns joined from the roster, the platform and the injury reports.
MEASURES = """
    fantasy_points_ppr targets receptions receiving_yards receiving_tds carries rushing_yards rushing_tds
    passing_yards passing_tds interceptions target_share air_yards_share wopr wopr_x wopr_y racr
    receiving_epa rushing_epa passing_epa
""".split()
BIO_COLUMNS = (
    "name",
    "position",
    "birth_date",
    "height",
    "weight",
    "college",
    "sleeper_id",
    "pfr_id",
)
PLATFORM_STATUS_COLUMNS = (
    "status",
    "injury_status",
    "depth_chart_order",
    "search_rank",
)
INJURY_COLUMNS = ("games_missed", "ir_flag")

# Output order of the added columns: grouped by topic, regardless of the join order chosen for performance.
_ADDED_COLUMNS = (
    "full_name",
    *BIO_COLUMNS,
    *PLATFORM_STATUS_COLUMNS,
    "avg_snap_pct",
    "age_at_season",
    *links.DRAFT_COLUMNS.values(),
    "is_undrafted",
    *links.COMBINE_COLUMNS.values(),
    *INJURY_COLUMNS,
    *links.COLLEGE_MEASURES,
)


def exploration_panel(seasons: DataFrame, rosters: DataFrame) -> DataFrame:
    """Enrich all seasons with player name, position and age, without a minimum-games filter."""
    players = links.deduplicate_by_key(
        rosters, "player_id", ["name", "position", "birth_date"]
    )
    return with_age(with_players(seasons, players)).drop("birth_date")


def clean_panel(
    seasons: DataFrame,
    rosters: DataFrame,
    platform_players: DataFrame | None = None,
    snap_shares: DataFrame | None = None,
    draft_picks: DataFrame | None = None,
    combine_results: DataFrame | None = None,
    injury_seasons: DataFrame | None = None,
    college_features: DataFrame | None = None,
) -> DataFrame:
    """Return the qualifying seasons enriched with columns from each provided source.

    Player-level sources are first merged into one row per player, so the wide season rows are
    shuffled at most twice: by player and season, then by player, a partitioning that the feature windows
    reuse. College features require ``draft_picks``, which supplies the draft class.
    """
    panel = qualifying_seasons = filter_qualifying_seasons(seasons)
    if snap_shares is not None:
        panel = with_season_facts(panel, snap_shares, ["avg_snap_pct"])
    if injury_seasons is not None:
        panel = with_injuries(panel, injury_seasons)

    players = build_player_profiles(
        rosters, platform_players, draft_picks, combine_results, college_features
    )
    panel = with_age(with_players(panel, players))
    if draft_picks is not None:
        panel = _with_undrafted_flag(panel)
    return select_available(
        panel,
        dict.fromkeys([*qualifying_seasons.columns, *_ADDED_COLUMNS, *panel.columns]),
    )


def build_player_profiles(
    rosters: DataFrame,
    platform_players: DataFrame | None = None,
    draft_picks: DataFrame | None = None,
    combine_results: DataFrame | None = None,
    college_features: DataFrame | None = None,
) -> DataFrame:
    """Build one row per rostered or drafted player, with attributes from all provided sources.

    Roster and draft data supply the join keys for the other sources. They are read once and materialized as
    ``player_keys``, so hot key detection for each lookup only scans its key columns.
    """
    players = links.deduplicate_by_key(rosters, "player_id", BIO_COLUMNS)
    if draft_picks is not None:
        players = players.join(
            links.deduplicate_draft_picks(draft_picks), "player_id", "full"
        )
    lookups = []
    if platform_players is not None and has_required_columns(
        "platform status", players, ["sleeper_id"]
    ):
        lookups.append((with_platform_status, platform_players))
    if combine_results is not None and has_required_columns(
        "combine results", players, ["pfr_id"]
    ):
        players = players.join(links.get_combine_ids(rosters), "player_id", "left")
        lookups.append((links.with_combine_tests, combine_results))
    if college_features is not None and has_required_columns(
        "college links", players, ["name", "draft_season"]
    ):
        lookups.append((links.with_college_production, college_features))
    profiles = player_keys = materialize_by_column(players) if lookups else players
    for add_columns, source in lookups:
        profiles = add_columns(profiles, source, player_keys)
    return profiles


def filter_qualifying_seasons(
    seasons: DataFrame, min_games: int = MIN_GAMES
) -> DataFrame:
    """Filter by skill position and minimum games where those columns exist, and cast measures to numeric."""
    if "position" in seasons.columns:
        seasons = seasons.filter(F.col("position").isin(*SKILL_POSITIONS))
    if "games" in seasons.columns:
        seasons = seasons.filter(F.col("games") >= min_games)
    return with_wopr(coerce_numeric(seasons, MEASURES))


def with_wopr(seasons: DataFrame) -> DataFrame:
    """Coalesce the season-level usage rating (``wopr_y``) and the sum over weeks (``wopr_x``) into ``wopr``."""
    return coalesce_columns(seasons, "wopr", ["wopr_y", "wopr_x"])


def with_season_facts(
    panel: DataFrame, facts: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Left join columns from a fact table with one row per player and season. Unmatched rows get nulls."""
    return panel.join(
        facts.select(*PLAYER_SEASON_KEY, *columns), PLAYER_SEASON_KEY, "left"
    )


def with_injuries(panel: DataFrame, injury_seasons: DataFrame) -> DataFrame:
    """Add games missed and the long-absence flag. Seasons without injury reports get null, not 0."""
    return with_season_facts(panel, injury_seasons, INJURY_COLUMNS)


def with_players(panel: DataFrame, players: DataFrame) -> DataFrame:
    """Left join a dimension table with one row per player, renaming ``name`` to ``full_name``.

    The panel's name and position take precedence, but a null position falls back to the roster's. Any other
    roster column whose name collides gets the suffix ``_roster``.
    """
    panel_columns = set(panel.columns) - {"player_id"}
    players = (
        players.drop("name")
        if "full_name" in panel_columns
        else players.withColumnRenamed("name", "full_name")
    )
    collision_renames = {
        name: f"{name}_roster" for name in players.columns if name in panel_columns
    }
    joined_df = panel.join(
        players.withColumnsRenamed(collision_renames), "player_id", "left"
    )
    return (
        coalesce_columns(joined_df, "position", ["position", "position_roster"])
        if "position" in collision_renames
        else joined_df
    )


def with_platform_status(
    players: DataFrame, platform_players: DataFrame, player_keys: DataFrame
) -> DataFrame:
    """Add the platform's status columns. ``sleeper_id`` is numeric in the roster but a string on the platform."""
    join_key = format_numeric_id(F.col("sleeper_id")).alias("sleeper_id")
    status_df = links.deduplicate_by_key(
        platform_players, "sleeper_id", PLATFORM_STATUS_COLUMNS
    )
    keyed_df = players.withColumn("sleeper_id", join_key)
    return join_dimension(
        keyed_df,
        status_df,
        ["sleeper_id"],
        ["player_id"],
        key_counts=player_keys.groupBy(join_key).count(),
    )


def with_age(panel: DataFrame) -> DataFrame:
    """Add the player's age at the start of the season."""
    if not has_required_columns("ages", panel, ["birth_date"]):
        return panel
    return panel.withColumn(
        "age_at_season", age_at_season(F.col("birth_date"), F.col("season"))
    )


def with_draft_capital(panel: DataFrame, draft_picks: DataFrame) -> DataFrame:
    """Add draft pick, round, age and year, and flag players without a pick as undrafted."""
    return _with_undrafted_flag(
        panel.join(links.deduplicate_draft_picks(draft_picks), "player_id", "left")
    )


def _with_undrafted_flag(panel: DataFrame) -> DataFrame:
    if not has_required_columns("the undrafted flag", panel, ["draft_pick"]):
        return panel
    return panel.withColumn("is_undrafted", to_indicator(F.col("draft_pick").isNull()))
