"""Record linkage across the sources' ID systems. Most results have one row per player."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.text import has_name_key, parse_height_inches, name_key
from yardline.operators.columns import get_available_columns, select_available
from yardline.operators.components import connected_components
from yardline.operators.dedup import first_per_key
from yardline.operators.joins import join_dimension
from yardline.operators.similarity import near_matches
from yardline.session import materialize, materialize_by_column, limit_partition_size

# Mappings from source column names to panel column names.
DRAFT_COLUMNS = {
    "pick": "draft_pick",
    "round": "draft_round",
    "age": "age_at_draft",
    "season": "draft_season",
    "cfb_player_id": "cfb_player_id",
}
COMBINE_COLUMNS = {
    "forty": "combine_forty",
    "wt": "combine_weight",
    "ht": "combine_height",
    "vertical": "combine_vertical",
    "bench": "combine_bench",
}
COLLEGE_MEASURES = """
    college_rec_yards college_rec_tds college_targets college_rush_yards college_rush_tds college_rush_atts
    college_dominator_rate college_years college_pass_yards college_pass_tds college_pass_ints college_pass_atts
""".split()

ID_SYSTEMS = ("gsis_id", "pfr_id", "sleeper_id")

_COLLEGE_JOIN_KEYS = ["name_key", "draft_season"]


def deduplicate_by_key(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """Keep the first row per non-null key, selecting the requested columns that exist.

    Rows are ordered by ``row_id``, or by their values if the source has no ``row_id``.
    """
    valid_df = select_available(df, [key, "row_id", *columns]).filter(
        f"{key} IS NOT NULL"
    )
    return first_per_key(
        valid_df, [key], get_available_columns(valid_df, ["row_id"])
    ).drop("row_id")


def deduplicate_draft_picks(draft_picks: DataFrame) -> DataFrame:
    """Return the first draft record for each player, using panel column names."""
    return deduplicate_by_key(
        draft_picks, "player_id", DRAFT_COLUMNS
    ).withColumnsRenamed(DRAFT_COLUMNS)


def build_combine_profiles(combine_results: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return combine results by ``player_id``, joined on each player's first non-null roster ``pfr_id``."""
    joined_df = join_dimension(
        get_combine_ids(rosters),
        _prepare_combine_tests(combine_results),
        ["combine_id"],
        ["player_id"],
        "inner",
    )
    return joined_df.drop("combine_id")


def get_combine_ids(rosters: DataFrame) -> DataFrame:
    """Return each player's first non-null ``pfr_id`` as ``combine_id``."""
    return deduplicate_by_key(
        rosters.filter("pfr_id IS NOT NULL"), "player_id", ["pfr_id"]
    ).toDF("player_id", "combine_id")


def with_combine_tests(
    players: DataFrame, combine_results: DataFrame, player_keys: DataFrame
) -> DataFrame:
    """Join combine results and drop ``combine_id``. ``player_keys`` is a materialized copy of the join keys."""
    key_counts = player_keys.groupBy("combine_id").count()
    joined_df = join_dimension(
        players,
        _prepare_combine_tests(combine_results),
        ["combine_id"],
        ["player_id"],
        key_counts=key_counts,
    )
    return joined_df.drop("combine_id")


def _prepare_combine_tests(combine_results: DataFrame) -> DataFrame:
    combine_tests = deduplicate_by_key(combine_results, "pfr_id", COMBINE_COLUMNS)
    if "ht" in combine_tests.columns:
        combine_tests = combine_tests.withColumn("ht", parse_height_inches(F.col("ht")))
    return combine_tests.withColumnsRenamed({"pfr_id": "combine_id", **COMBINE_COLUMNS})


def with_college_production(
    players: DataFrame, college_features: DataFrame, player_keys: DataFrame
) -> DataFrame:
    """Join the final college season on name and draft class. ``player_keys`` is a materialized copy of the keys."""
    join_key = name_key(F.col("name")).alias("name_key")
    final_seasons = _deduplicate_college_names(college_features, COLLEGE_MEASURES).drop(
        "college_player_id", "team"
    )
    key_counts = player_keys.groupBy(join_key, "draft_season").count()
    joined_df = join_dimension(
        players.select("*", join_key),
        final_seasons,
        _COLLEGE_JOIN_KEYS,
        ["player_id"],
        key_counts=key_counts,
    )
    return joined_df.drop("name_key")


def match_college_players(
    rosters: DataFrame, draft_picks: DataFrame, college_features: DataFrame
) -> DataFrame:
    """Match drafted players to their final college season on normalized name and draft class.

    College rows are deduplicated on the join key first, so the join never fans out.
    """
    final_seasons = _deduplicate_college_names(college_features, COLLEGE_MEASURES)
    matched_df = join_dimension(
        _get_drafted_name_keys(rosters, draft_picks),
        final_seasons,
        _COLLEGE_JOIN_KEYS,
        ["player_id"],
        "inner",
    )
    return matched_df.select("player_id", *final_seasons.columns)


def fuzzy_match_college_players(
    rosters: DataFrame, draft_picks: DataFrame, college_features: DataFrame
) -> DataFrame:
    """Match drafted players with no exact match to the closest name in their class, within edit distance 2."""
    with limit_partition_size(rosters.sparkSession):
        final_seasons = materialize(
            _deduplicate_college_names(college_features, ["college_rec_yards"])
        )
        college_keys = final_seasons.select(*_COLLEGE_JOIN_KEYS, "college_player_id")
        unmatched_df = materialize(
            join_dimension(
                _get_drafted_name_keys(rosters, draft_picks),
                college_keys,
                _COLLEGE_JOIN_KEYS,
                ["player_id"],
            )
            .filter("college_player_id IS NULL")
            .drop("college_player_id")
        )
        candidates = final_seasons.withColumnRenamed("name_key", "college_name_key")
        fuzzy_matches = near_matches(
            unmatched_df, "name_key", candidates, "college_name_key", ["draft_season"]
        )
        best_matches = _select_top_receiving_rows(
            fuzzy_matches.join(candidates, ["college_name_key", "draft_season"]),
            ["distance"],
        )
        matched_df = join_dimension(
            unmatched_df, best_matches, _COLLEGE_JOIN_KEYS, ["player_id"], "inner"
        )
        return materialize_by_column(
            matched_df.select(
                "player_id",
                *_COLLEGE_JOIN_KEYS,
                "college_player_id",
                "team",
                "college_name_key",
                "distance",
            )
        )


def _get_drafted_name_keys(rosters: DataFrame, draft_picks: DataFrame) -> DataFrame:
    player_names = deduplicate_by_key(rosters, "player_id", ["name"])
    draft_classes = deduplicate_by_key(draft_picks, "player_id", ["season"])
    drafted_players = player_names.filter(has_name_key(F.col("name"))).join(
        draft_classes, "player_id"
    )
    return drafted_players.select("player_id", name_key(F.col("name")), "season").toDF(
        "player_id", *_COLLEGE_JOIN_KEYS
    )


def _deduplicate_college_names(
    college_features: DataFrame, columns: Sequence[str]
) -> DataFrame:
    name = F.col("player_name")
    keyed_df = college_features.filter(has_name_key(name)).withColumn(
        "name_key", name_key(name)
    )
    measures = get_available_columns(college_features, columns)
    return _select_top_receiving_rows(
        keyed_df.selectExpr(
            *_COLLEGE_JOIN_KEYS, "cfb_player_id AS college_player_id", "team", *measures
        )
    )


def _select_top_receiving_rows(
    college_df: DataFrame, leading_sort_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per name and class, ordered by ``leading_sort_keys``, then receiving yards descending."""
    yards_expr = (
        "college_rec_yards" if "college_rec_yards" in college_df.columns else "NULL"
    )
    sortable_df = college_df.selectExpr(
        "*", f"coalesce(-{yards_expr}, double('inf')) AS _fewer_yards"
    )
    order_by = [*leading_sort_keys, "_fewer_yards", "college_player_id", "team"]
    return first_per_key(sortable_df, _COLLEGE_JOIN_KEYS, order_by).drop("_fewer_yards")


def resolve_identity_groups(player_ids: DataFrame) -> DataFrame:
    """Group ID map rows into connected components by shared IDs, and flag groups with multiple players.

    Each row links only to the first row with the same ID, not pairwise, so the edge count grows linearly.
    """
    string_ids = player_ids.selectExpr(
        "row_id", *(f"string({system}) AS {system}" for system in ID_SYSTEMS)
    )
    unpivoted_ids = string_ids.unpivot("row_id", None, "system", "id").filter(
        "id IS NOT NULL"
    )
    id_stats = unpivoted_ids.groupBy("system", "id").agg(
        F.min("row_id").alias("first_row"), F.count("*").alias("holders")
    )
    edges = join_dimension(
        unpivoted_ids,
        id_stats.filter("holders > 1"),
        ["system", "id"],
        ["row_id"],
        "inner",
    )
    components = connected_components(edges, "row_id", "first_row").withColumnRenamed(
        "node", "row_id"
    )
    members = materialize(
        player_ids.join(components, "row_id", "left").selectExpr(
            "row_id", "coalesce(component, row_id) AS group_id", "gsis_id"
        )
    )
    group_counts = members.groupBy("group_id").agg(
        F.count("*").alias("group_rows"),
        F.count_distinct("gsis_id").alias("group_players"),
    )
    return join_dimension(
        members, group_counts, ["group_id"], ["row_id"], "inner"
    ).selectExpr(
        "row_id",
        "group_id",
        "group_rows",
        "group_players",
        "group_players > 1 AS in_conflict",
    )
