"""Test record linkage and the joins that build the player-season panel. All players are fictional."""

import pytest

from tests.support import collect_sorted_rows
from yardline.plans import links, panel
from yardline.plans.views import SourceViews

ROSTER_SCHEMA = "row_id BIGINT, player_id STRING, name STRING, pfr_id STRING"
PICKS_SCHEMA = "row_id BIGINT, player_id STRING, season INT, pick INT"
COLLEGE_SCHEMA = "cfb_player_id STRING, player_name STRING, team STRING, draft_season INT, college_rec_yards DOUBLE"


def test_seasons_are_filtered_by_games_and_by_position_if_column_exists(frame):
    rows = [
        ("a", 4, "WR", "12"),
        ("b", 3, "WR", "1"),
        ("c", None, "WR", "1"),
        ("d", 9, "K", "n/a"),
    ]
    seasons_df = frame(
        "player_id STRING, games INT, position STRING, targets STRING", *rows
    )
    assert collect_sorted_rows(
        panel.filter_qualifying_seasons(seasons_df), "player_id", "targets"
    ) == [("a", 12.0)]
    any_position_df = panel.filter_qualifying_seasons(seasons_df.drop("position"))
    assert collect_sorted_rows(any_position_df, "player_id", "targets") == [
        ("a", 12.0),
        ("d", None),
    ]


def test_season_columns_take_precedence_over_roster_columns(frame):
    schema = "player_id STRING, position STRING, college STRING"
    seasons_df = frame(schema, ("a", "WR", "North"), ("b", None, None))
    players_df = frame(
        f"{schema}, name STRING", ("a", "RB", "South", "Al"), ("b", "TE", "East", "Bo")
    )
    joined_df = panel.with_players(seasons_df, players_df)
    assert joined_df.columns == [
        "player_id",
        "position",
        "college",
        "college_roster",
        "full_name",
    ]
    assert collect_sorted_rows(joined_df) == [
        ("a", "WR", "North", "South", "Al"),
        ("b", "TE", None, "East", "Bo"),
    ]


def test_steps_missing_required_columns_are_skipped_with_warning(frame, caplog):
    panel_df = panel.clean_panel(
        frame("player_id STRING, season INT", ("a", 2020)),
        frame("player_id STRING, position STRING", ("a", "QB")),
        platform_players=frame("sleeper_id STRING, status STRING"),
        draft_picks=frame(PICKS_SCHEMA),
        combine_results=frame("pfr_id STRING, forty DOUBLE"),
        college_features=frame(COLLEGE_SCHEMA),
    )
    assert panel_df.columns == [
        "player_id",
        "season",
        "position",
        "draft_pick",
        "draft_season",
        "is_undrafted",
    ]
    skipped_steps = [
        message.split(":")[0].removeprefix("Skipping ") for message in caplog.messages
    ]
    assert skipped_steps == [
        "platform status",
        "combine results",
        "college links",
        "ages",
    ]


def test_draft_picks_are_deduplicated_to_first_row_per_player(frame):
    picks_df = frame(
        PICKS_SCHEMA,
        (2, "a", 2019, 5),
        (1, "a", 2020, None),
        (3, "b", 2020, 7),
        (4, None, 2020, 1),
    )
    joined_df = panel.with_draft_capital(
        frame("player_id STRING", "a", "b", "c"), picks_df
    )
    assert collect_sorted_rows(joined_df) == [
        ("a", None, 2020, 1),
        ("b", 7, 2020, 0),
        ("c", None, None, 1),
    ]


def test_combine_results_join_on_first_non_null_pfr_id_per_player(frame):
    id_pairs = [("a", None), ("a", "p"), ("a", "q"), ("b", "p"), ("c", None)]
    rosters_df = frame(
        ROSTER_SCHEMA,
        *((n, player, "", pfr_id) for n, (player, pfr_id) in enumerate(id_pairs)),
    )
    heights = [(2, "p", "6-0"), (1, "p", "6-3"), (3, "q", "5-9"), (4, None, "70")]
    combine_df = frame("row_id BIGINT, pfr_id STRING, ht STRING", *heights)
    assert collect_sorted_rows(
        links.build_combine_profiles(combine_df, rosters_df)
    ) == [("a", 75.0), ("b", 75.0)]


@pytest.fixture
def prospects(frame):
    names = {
        "a": "Al Bo Jr.",
        "b": "AL BO",
        "c": "???",
        "d": "Cyrus Dale",
        "e": "Evan Fox",
        "f": "Gil Hay",
    }
    college_rows = [
        ("1", "Al Bo", "North", 2020, 300.0),
        ("3", "Al  Bo", "North", 2020, 900.0),
        ("2", "Al Bo III", "South", 2020, 900.0),
        ("4", "", "North", 2020, 1.0),
        ("5", "Cyrus Dal", "North", 2020, 10.0),
        ("6", "Cirus Dal", "North", 2020, 999.0),
        ("7", "Evan Fox", "North", 2021, 1.0),
        ("8", "Gil Hayess", "North", 2020, 1.0),
    ]
    return (
        frame(
            ROSTER_SCHEMA,
            *(
                (n, player, name, None)
                for n, (player, name) in enumerate(names.items())
            ),
        ),
        frame(PICKS_SCHEMA, *((n, player, 2020, 1) for n, player in enumerate(names))),
        frame(COLLEGE_SCHEMA, *college_rows),
    )


def test_duplicate_names_match_most_productive_college_player_in_draft_class(prospects):
    assert collect_sorted_rows(
        links.match_college_players(*prospects), "player_id", "college_player_id"
    ) == [("a", "2"), ("b", "2")]


def test_unmatched_players_fuzzy_match_closest_name_within_edit_distance_two(prospects):
    matches_df = links.fuzzy_match_college_players(*prospects)
    assert collect_sorted_rows(
        matches_df, "player_id", "college_player_id", "distance"
    ) == [("d", "5", 1)]


def test_identity_resolution_matches_ids_only_within_same_source_system(frame):
    rows = [
        (1, "a", "p", None),
        (2, "b", "p", 7.0),
        (3, None, None, 7.0),
        (4, "p", "7.0", None),
        (5, None, None, None),
    ]
    groups_df = links.resolve_identity_groups(
        frame("row_id BIGINT, gsis_id STRING, pfr_id STRING, sleeper_id DOUBLE", *rows)
    )
    connected_rows = [(row_id, 1, 3, 2, True) for row_id in (1, 2, 3)]
    assert collect_sorted_rows(groups_df) == [
        *connected_rows,
        (4, 4, 1, 1, False),
        (5, 5, 1, 0, False),
    ]


def test_source_joins_do_not_add_or_drop_rows(spark, league):
    views = SourceViews(spark, league)
    key_columns = ("player_id", "season")
    assert collect_sorted_rows(views.clean_panel, *key_columns) == collect_sorted_rows(
        views.seasons.filter("games >= 4"), *key_columns
    )
