"""Example-based tests for the league, platform and college feeds. All players and payloads are synthetic."""

import json
from datetime import datetime

import pytest

from tests.support import collect_sorted_rows
from yardline.plans import audits, college, feeds, market, quality, weekly
from yardline.sources.payloads import parse_objects
from yardline.sources.schemas import RAW_TABLE_SCHEMAS


def make_timestamp(day):
    return datetime(2026, 5, day)


def test_rosters_keep_skill_players_with_ids_and_select_available_columns(frame):
    positions = [
        ("a", "WR"),
        ("a", "WR"),
        ("b", "wr"),
        ("c", "K"),
        ("d", None),
        (None, "QB"),
    ]
    rows = [(player, position, "x") for player, position in positions]
    rosters = feeds.rosters(
        frame("gsis_id STRING, position STRING, birthdate STRING", *rows)
    )
    assert (rosters.columns, collect_sorted_rows(rosters)) == (
        ["player_id", "position", "birth_date"],
        rows[:2],
    )


@pytest.fixture
def snaps(frame):
    reports = [
        ("p", 0.2),
        ("p", 0.4),
        ("p", None),
        ("q", 0.9),
        ("r", None),
        ("lost", 1.0),
        ("lost", 1.0),
        (None, 1.0),
    ]
    rows = [(pfr_id, 2020, "REG", share) for pfr_id, share in reports] + [
        ("p", 2020, "WC", 1.0)
    ]
    crosswalk_rows = [
        ("a", "p"),
        ("a", "p"),
        ("a", "q"),
        ("b", "q"),
        ("c", "r"),
        (None, "lost"),
        ("d", None),
    ]
    return (
        frame(
            "pfr_player_id STRING, season INT, game_type STRING, offense_pct DOUBLE",
            *rows
        ),
        frame("gsis_id STRING, pfr_id STRING", *crosswalk_rows),
    )


def test_snap_report_counts_once_per_matching_crosswalk_row(snaps):
    shares = dict(
        collect_sorted_rows(feeds.snap_shares(*snaps), "player_id", "avg_snap_pct")
    )
    assert shares == pytest.approx({"a": (2 * 0.6 + 0.9) / 5, "b": 0.9, "c": None})


def test_crosswalk_audit_accounts_for_every_report(snaps):
    assert collect_sorted_rows(audits.audit_snap_crosswalk(*snaps)) == [
        (2020, 8, 1, 2, 4, 1, 1)
    ]


def test_out_and_doubtful_reports_count_as_games_missed(frame):
    statuses = ["Out", "Out", "Out", "Doubtful", "Questionable", "out", None]
    rows = [("a", 2020, "REG", status) for status in statuses]
    rows += [
        ("a", 2020, "WC", "Out"),
        ("b", 2020, "REG", None),
        (None, 2020, "REG", "Out"),
    ]
    reports = frame(
        "gsis_id STRING, season INT, game_type STRING, report_status STRING", *rows
    )
    assert collect_sorted_rows(feeds.injury_seasons(reports)) == [
        ("a", 2020, 4, 1),
        ("b", 2020, 0, 0),
    ]
    assert collect_sorted_rows(feeds.injury_seasons(reports.drop("game_type"))) == [
        ("a", 2020, 5, 1),
        ("b", 2020, 0, 0),
    ]


def test_weekly_snap_shares_are_empty_when_snap_column_is_missing(frame):
    shares = weekly.snap_shares(frame("player_id STRING, season INT", ("a", 2020)))
    assert (shares.dtypes[-1], shares.collect()) == (("avg_snap_pct", "double"), [])


def test_reconciliation_reports_only_mismatches(frame):
    schema = "player_id STRING, season INT, fantasy_points_ppr DOUBLE"
    season_totals = {
        "agrees": 3.004,
        "both null": None,
        "differs": 3.01,
        "one null": None,
        "seasonal": 1.0,
    }
    weekly_points = [("agrees", 1.0), ("agrees", 2.0), ("both null", None)]
    weekly_points += [("differs", 3.0), ("one null", 0.0), ("weekly", None)]
    mismatches = weekly.reconcile_season_points(
        frame(
            schema,
            *((player, 2020, points) for player, points in season_totals.items())
        ),
        frame(schema, *((player, 2020, points) for player, points in weekly_points)),
    )
    assert collect_sorted_rows(mismatches, "player_id", "finding", "weeks") == [
        ("differs", "differs", 1),
        ("one null", "differs", 1),
        ("seasonal", "only_seasonal", 0),
        ("weekly", "only_weekly", 1),
    ]


def test_platform_players_are_deduplicated_to_first_skill_position_record(frame):
    pages = [
        {
            "1": {"fantasy_positions": ["K"]},
            "2": {"fantasy_positions": None},
            "3": "gone",
            "4": None,
        },
        {
            "1": {
                "full_name": "Zoë",
                "fantasy_positions": ["DB", None, "WR"],
                "age": "old",
                "search_rank": 4,
            }
        },
        {
            "1": {"full_name": "Later", "fantasy_positions": ["WR"]},
            "5": {"fantasy_positions": ["QB"]},
        },
    ]
    rows = [
        (n, make_timestamp(9 - n), json.dumps(page)) for n, page in enumerate(pages)
    ]
    payloads = frame(RAW_TABLE_SCHEMAS["player_payloads"], *rows)
    players = market.extract_unique_players(parse_objects(payloads))
    assert collect_sorted_rows(
        players, "sleeper_id", "full_name", "fantasy_positions", "age"
    ) == [
        ("1", "Zoë", "DB,WR", None),
        ("5", None, "QB", None),
    ]
    assert collect_sorted_rows(market.market_ranks(players, 2019)) == [
        ("1", "Zoë", None, 4, 2019)
    ]


def test_non_numeric_stat_values_become_null(frame):
    stats = {
        "a": 1.5,
        "A": "41",
        "b": "4 1",
        "c": True,
        "d": None,
        "e": {"home": 1},
        "f": [1],
    }
    payloads = frame(
        RAW_TABLE_SCHEMAS["stats_payloads"],
        (1, "9", 2020, 200, json.dumps(stats)),
        (2, "9", 2020, 200, "{}"),
    )
    actual = dict(
        collect_sorted_rows(
            market.extract_stat_values(parse_objects(payloads)), "stat", "stat_value"
        )
    )
    assert actual == {"a": 1.5, "A": 41.0} | dict.fromkeys("bcdef")


@pytest.fixture
def college_seasons(frame):
    """Return a factory that pivots (year, category, id, name, team, stat type, stat) records into wide rows."""

    def build(*records):
        fields = ("playerId", "player", "team", "statType", "stat")
        rows = [
            (
                n,
                year,
                category,
                200,
                make_timestamp(1),
                json.dumps([dict(zip(fields, values))]),
            )
            for n, (year, category, *values) in enumerate(records)
        ]
        return college.seasons(
            college.parse_college_responses(
                frame(RAW_TABLE_SCHEMAS["college_payloads"], *rows)
            )
        )

    return build


def test_categories_pivot_to_one_row_per_player_year_and_team(college_seasons):
    seasons = college_seasons(
        (2020, "receiving", "1", None, "North", "YDS", "500"),
        (2020, "receiving", "1", "Bo", "North", "YDS", " 350 "),
        (2020, "receiving", "1", "Bo", "North", "YDS", "7d"),
        (2020, "receiving", "1", "Aa", "North", "LONG", "70"),
        (2020, "rushing", "1", "Al", "North", "YDS", "-4"),
        (2020, "passing", "1", None, None, "TD", "2"),
        (2020, "rushing", "2", "Cy", "North", "REC", "9"),
        (2020, "rushing", None, "Di", "North", "YDS", "9"),
    )
    assert collect_sorted_rows(
        seasons,
        "team",
        "player_name",
        "conference",
        "rec_yards",
        "rec_tds",
        "rush_yards",
        "pass_tds",
    ) == [
        ("", "", "", 0, 0, 0, 2),
        ("North", "Al", "", 850, 0, -4, 0),
    ]


def test_dominator_rate_is_share_of_team_output(college_seasons):
    seasons = college_seasons(
        (2020, "receiving", "1", "Al", "North", "YDS", "800"),
        (2020, "receiving", "1", "Al", "North", "TD", "10"),
        (2020, "rushing", "2", "Bo", "North", "YDS", "400"),
        (2020, "rushing", "2", "Bo", "North", "TD", "5"),
        (2020, "passing", "3", "Cy", "South", "YDS", "3000"),
    )
    rates = collect_sorted_rows(
        college.features(seasons),
        "cfb_player_id",
        "draft_season",
        "college_dominator_rate",
    )
    assert rates == [("1", 2021, 0.6667), ("2", 2021, 0.3333), ("3", 2021, None)]


def test_college_years_counts_distinct_years_in_four_year_window(college_seasons):
    team_seasons = [
        (2016, "North"),
        (2018, "North"),
        (2018, "South"),
        (2019, "South"),
        (2020, "South"),
    ]
    seasons = college_seasons(
        *((year, "rushing", "1", "Al", team, "YDS", "1") for year, team in team_seasons)
    )
    years = collect_sorted_rows(
        college.features(seasons), "college_season", "college_years"
    )
    assert years == [(2016, 1), (2018, 2), (2018, 2), (2019, 3), (2020, 3)]


def test_source_rules_check_one_season_and_handle_missing_columns(frame, caplog):
    shares = frame("player_id STRING, season INT", ("a", 2023), ("a", 2022))
    results = quality.check_sources({"snap_shares": shares})
    assert collect_sorted_rows(results) == [
        ("snap_range", 1, 0, False),
        ("snap_rows", 1, 1, True),
    ]
    assert caplog.messages == ["snap_shares lacks the required columns avg_snap_pct."]


def test_traded_player_gets_team_with_most_weeks_with_latest_as_tiebreaker(frame):
    games = [
        *(("a", 1, "North", 2.0), ("a", 2, "North", 4.0), ("a", 3, "South", 9.0)),
        *(
            ("b", 1, "North", 6.0),
            ("b", 2, "South", 3.0),
            ("c", 1, None, 5.0),
            ("d", 1, "West", None),
        ),
    ]
    weekly_stats = frame(
        "player_id STRING, week INT, recent_team STRING, targets DOUBLE", *games
    ).selectExpr(
        "*",
        "2020 AS season",
        "0D AS carries",
        "0D AS passing_yards",
        "0D AS rushing_yards",
    )
    assert collect_sorted_rows(
        weekly.compute_team_context(weekly_stats),
        "player_id",
        "team",
        "team_targets_per_game",
        "share_of_targets",
    ) == [
        ("a", "North", 6.0, 0.5),
        ("b", "South", 6.0, 0.25),
        ("d", "West", 0.0, None),
    ]
