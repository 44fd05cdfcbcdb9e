"""DuckDB SQL equivalents of the landing queries, run against views of the raw tables."""

SKILL_POSITIONS = "('QB', 'RB', 'WR', 'TE')"
DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_BOX_SCORE_COLUMNS = """targets receptions receiving_yards receiving_tds carries rushing_yards rushing_tds
    passing_yards passing_tds interceptions fantasy_points_ppr"""
_ADVANCED_STAT_COLUMNS = "target_share air_yards_share wopr_x wopr_y racr receiving_epa rushing_epa passing_epa"


def _nan_as_null(columns: str) -> str:
    return (
        "REPLACE ("
        + ", ".join(
            f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns.split()
        )
        + ")"
    )


def _is_json(json_type: str) -> str:
    return f"CASE WHEN json_valid(payload) THEN json_type(payload) = '{json_type}' ELSE false END"


_IS_VALID_STATS_PAYLOAD = f"coalesce(http_status = 200, false) AND {_is_json('OBJECT')}"
_IS_VALID_COLLEGE_PAYLOAD = f"""CASE WHEN http_status = 200 AND {_is_json('ARRAY')}
    THEN len(list_filter(json_type(payload, '$[*]'), lambda kind: kind != 'OBJECT')) = 0 ELSE false END"""

SEASONAL_STATS = f"SELECT * {_nan_as_null(f'{_BOX_SCORE_COLUMNS} {_ADVANCED_STAT_COLUMNS}')} FROM seasonal_stats WHERE season_type = 'REG'"

WEEKLY_STATS = f"SELECT * {_nan_as_null(f'{_BOX_SCORE_COLUMNS} snap_pct')} FROM weekly_stats WHERE season_type = 'REG'"

ROSTERS = f"""
SELECT row_id, gsis_id AS player_id, sleeper_id, pfr_id, name, position, birthdate AS birth_date,
       college, height, weight
FROM (SELECT * {_nan_as_null('sleeper_id height weight')} FROM player_ids)
WHERE gsis_id IS NOT NULL AND position IN {SKILL_POSITIONS}
"""

SNAP_SHARES = """
SELECT gsis_id AS player_id, season, avg(if(isnan(offense_pct), NULL, offense_pct)) AS avg_snap_pct
FROM snap_reports JOIN player_ids ON pfr_id = pfr_player_id
WHERE game_type = 'REG' AND gsis_id IS NOT NULL
GROUP BY ALL
"""

DRAFT_PICKS = f"""
SELECT row_id, gsis_id AS player_id, season, pick, round, age, college, cfb_player_id, car_av
FROM (SELECT * {_nan_as_null('age car_av')} FROM draft_picks)
"""

COMBINE_RESULTS = f"SELECT * {_nan_as_null('draft_ovr forty wt vertical bench cone shuttle')} FROM combine_results"

INJURY_SEASONS = """
SELECT gsis_id AS player_id, season,
       count(*) FILTER (report_status IN ('Out', 'Doubtful')) AS games_missed,
       (games_missed >= 4)::INT AS ir_flag
FROM injury_reports
WHERE gsis_id IS NOT NULL AND game_type = 'REG'
GROUP BY gsis_id, season
"""

PLATFORM_RECORDS = f"""
WITH pages AS MATERIALIZED (SELECT * FROM player_payloads WHERE {_is_json('OBJECT')}),
entries AS (
    SELECT payload_id, fetched_at, unnest(json_keys(payload)) AS sleeper_id, unnest(json_extract(payload, '$.*')) AS r
    FROM pages
)
SELECT sleeper_id, r ->> 'full_name' AS full_name, r ->> 'first_name' AS first_name, r ->> 'last_name' AS last_name,
       r ->> 'position' AS position,
       array_to_string(json_extract_string(r, '$.fantasy_positions[*]'), ',') AS fantasy_positions,
       r ->> 'team' AS team, try_cast(r ->> 'age' AS INT) AS age, try_cast(r ->> 'years_exp' AS INT) AS years_exp,
       r ->> 'birth_date' AS birth_date, r ->> 'college' AS college, r ->> 'height' AS height,
       r ->> 'weight' AS weight, r ->> 'status' AS status, r ->> 'injury_status' AS injury_status,
       try_cast(r ->> 'depth_chart_order' AS INT) AS depth_chart_order,
       try_cast(r ->> 'search_rank' AS BIGINT) AS search_rank, try_cast(r ->> 'number' AS INT) AS number,
       payload_id, fetched_at
FROM entries
WHERE list_has_any(json_extract_string(r, '$.fantasy_positions[*]'), ['QB', 'RB', 'WR', 'TE'])
"""

PLATFORM_PLAYERS = f"""
SELECT * EXCLUDE (payload_id, fetched_at) FROM ({PLATFORM_RECORDS})
QUALIFY row_number() OVER (PARTITION BY sleeper_id ORDER BY payload_id) = 1
"""

MARKET_RANKS = f"""
SELECT sleeper_id, full_name, position, search_rank, 2023 AS season
FROM ({PLATFORM_PLAYERS}) WHERE search_rank IS NOT NULL
"""

STAT_VALUES = rf"""
WITH usable AS MATERIALIZED (SELECT * FROM stats_payloads WHERE {_IS_VALID_STATS_PAYLOAD}),
entries AS (
    SELECT payload_id, player_id, season,
           unnest(json_keys(payload)) AS stat, unnest(json_extract_string(payload, '$.*')) AS written
    FROM usable
)
SELECT * EXCLUDE (written),
       CASE WHEN regexp_full_match(written, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(written AS DOUBLE) END AS stat_value
FROM entries
"""

COLLEGE_RECORDS = f"""
WITH usable AS MATERIALIZED (SELECT * FROM college_payloads WHERE {_IS_VALID_COLLEGE_PAYLOAD})
SELECT payload_id, college_season, category, r ->> 'playerId' AS cfb_player_id, r ->> 'player' AS player_name,
       r ->> 'team' AS team, r ->> 'conference' AS conference, r ->> 'statType' AS stat_type, r ->> 'stat' AS stat
FROM (SELECT payload_id, college_season, category, unnest(json_extract(payload, '$[*]')) AS r FROM usable)
"""

COLLEGE_SEASONS = f"""
WITH amounts AS (
    SELECT * REPLACE (coalesce(team, '') AS team), category || ' ' || stat_type AS kind,
           CASE WHEN regexp_full_match(stat, {DECIMAL_PATTERN}) THEN try_cast(stat AS DOUBLE) ELSE 0 END AS amount
    FROM ({COLLEGE_RECORDS})
)
SELECT cfb_player_id, college_season, team,
       coalesce(min(player_name), '') AS player_name, coalesce(min(conference), '') AS conference,
       sum(if(kind = 'receiving YDS', amount, 0)) AS rec_yards,
       sum(if(kind = 'receiving TD', amount, 0)) AS rec_tds,
       sum(if(kind = 'receiving REC', amount, 0)) AS rec_atts,
       sum(if(kind = 'rushing YDS', amount, 0)) AS rush_yards,
       sum(if(kind = 'rushing TD', amount, 0)) AS rush_tds,
       sum(if(kind = 'rushing CAR', amount, 0)) AS rush_atts,
       sum(if(kind = 'passing YDS', amount, 0)) AS pass_yards,
       sum(if(kind = 'passing TD', amount, 0)) AS pass_tds,
       sum(if(kind = 'passing INT', amount, 0)) AS pass_ints,
       sum(if(kind = 'passing ATT', amount, 0)) AS pass_atts,
       sum(if(kind = 'passing COMPLETIONS', amount, 0)) AS pass_completions
FROM amounts
WHERE cfb_player_id IS NOT NULL AND kind IN (
    'receiving YDS', 'receiving TD', 'receiving REC', 'rushing YDS', 'rushing TD', 'rushing CAR',
    'passing YDS', 'passing TD', 'passing INT', 'passing ATT', 'passing COMPLETIONS')
GROUP BY cfb_player_id, college_season, team
"""

COLLEGE_FEATURES = f"""
WITH seasons AS (SELECT *, rec_yards + rush_yards + 20 * (rec_tds + rush_tds) AS produced FROM ({COLLEGE_SEASONS}))
SELECT cfb_player_id, player_name, team, conference, college_season, college_season + 1 AS draft_season,
       rec_yards AS college_rec_yards, rec_tds AS college_rec_tds, rec_atts AS college_targets,
       rush_yards AS college_rush_yards, rush_tds AS college_rush_tds, rush_atts AS college_rush_atts,
       pass_yards AS college_pass_yards, pass_tds AS college_pass_tds, pass_ints AS college_pass_ints,
       pass_atts AS college_pass_atts, pass_completions AS college_pass_completions,
       count(DISTINCT college_season) OVER (
           PARTITION BY cfb_player_id ORDER BY college_season RANGE 3 PRECEDING)::INT AS college_years,
       round_even(produced / nullif(sum(produced) OVER (PARTITION BY college_season, team), 0) * 10000, 0) / 10000
           AS college_dominator_rate
FROM seasons
"""


def _coverage_sql(
    table: str,
    source_sql: str,
    id_column: str,
    season_expr: str = "NULL::INT",
    start_season: int | None = None,
) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {id_column}) AS player_count,
           coalesce(list_sort(list_distinct(list({season_expr}))), []) AS seasons
    FROM ({source_sql}) WHERE {f'{season_expr} BETWEEN {start_season} AND 2024' if start_season else 'true'}
    """


BASE_SOURCE_COVERAGE = " UNION ALL ".join(
    [
        _coverage_sql("nfl_seasonal_raw", SEASONAL_STATS, "player_id", "season", 2006),
        _coverage_sql("nfl_weekly_raw", WEEKLY_STATS, "player_id", "season", 2012),
        _coverage_sql("nfl_rosters", ROSTERS, "player_id"),
        _coverage_sql("sleeper_players", PLATFORM_PLAYERS, "sleeper_id"),
        _coverage_sql("snap_counts", SNAP_SHARES, "player_id", "season", 2012),
    ]
)

PROSPECT_SOURCE_COVERAGE = " UNION ALL ".join(
    [
        _coverage_sql("draft_picks", DRAFT_PICKS, "player_id", "season", 2016),
        _coverage_sql("combine_data", COMBINE_RESULTS, "pfr_id", "season", 2016),
        _coverage_sql("injuries", INJURY_SEASONS, "player_id", "season", 2016),
        _coverage_sql(
            "college_stats", COLLEGE_FEATURES, "cfb_player_id", "draft_season", 2016
        ),
    ]
)


def _rule_sql(
    name: str,
    from_clause: str,
    condition: str = "true",
    passed: str = "matched = checked",
) -> str:
    return f"""
    SELECT '{name}' AS rule, count(*) AS checked, count(*) FILTER ({condition}) AS matched, {passed} AS passed
    FROM {from_clause}
    """


_BASE_RULES = [
    _rule_sql("seasonal_rows", "seasons", passed="checked > 50 AND checked < 5000"),
    _rule_sql("seasonal_regular", "seasons", "season_type = 'REG'"),
    _rule_sql("weekly_rows", "weeks", passed="checked > 0"),
    _rule_sql("snap_rows", "snaps", passed="checked > 0"),
    _rule_sql("snap_range", "snaps", "avg_snap_pct >= 0 AND avg_snap_pct <= 1"),
    _rule_sql("roster_rows", "rosters", passed="checked > 0"),
    _rule_sql("roster_positions", "rosters", f"position IN {SKILL_POSITIONS}"),
    _rule_sql("platform_rows", "platform", passed="checked > 500"),
    _rule_sql(
        "platform_positions",
        "platform",
        "regexp_matches(fantasy_positions, '(^|,)(QB|RB|WR|TE)(,|$)')",
    ),
    _rule_sql(
        "platform_name", "platform", "lower(full_name) LIKE '%hill%'", "matched > 0"
    ),
]

BASE_SOURCE_RULES = f"""
WITH seasons AS (FROM ({SEASONAL_STATS}) WHERE season = 2023),
weeks AS (FROM ({WEEKLY_STATS}) WHERE season = 2023),
snaps AS (FROM ({SNAP_SHARES}) WHERE season = 2023),
rosters AS ({ROSTERS}),
platform AS ({PLATFORM_PLAYERS})
{' UNION ALL '.join(_BASE_RULES)}
"""

_PROSPECT_RULES = [
    _rule_sql("draft_rows", "picks", passed="checked > 200"),
    _rule_sql("pick_positive", "picks", "pick > 0"),
    _rule_sql("round_range", "picks", "round >= 1 AND round <= 7"),
    _rule_sql(
        "draft_college_id",
        "picks",
        "cfb_player_id IS NOT NULL",
        "10 * matched > 3 * checked",
    ),
    _rule_sql("combine_rows", "tests", passed="checked > 0"),
    _rule_sql("forty_present", "tests", "forty IS NOT NULL", "matched > 0"),
    _rule_sql(
        "forty_range", "tests WHERE forty IS NOT NULL", "forty >= 4 AND forty <= 5.5"
    ),
    _rule_sql("injury_rows", "injuries", passed="checked > 0"),
    _rule_sql("missed_nonnegative", "injuries", "games_missed >= 0"),
    _rule_sql("ir_binary", "injuries", "ir_flag IN (0, 1)"),
    _rule_sql("ir_present", "injuries", "ir_flag = 1", "matched > 0"),
    _rule_sql("college_rows", "prospects", passed="checked > 0"),
    _rule_sql("yards_nonnegative", "prospects", "college_rec_yards >= 0"),
    _rule_sql(
        "dominator_range",
        "prospects WHERE college_dominator_rate IS NOT NULL",
        "college_dominator_rate BETWEEN 0 AND 1",
    ),
]

PROSPECT_SOURCE_RULES = f"""
WITH picks AS (FROM ({DRAFT_PICKS}) WHERE season = 2023),
tests AS (FROM ({COMBINE_RESULTS}) WHERE season = 2023),
injuries AS (FROM ({INJURY_SEASONS}) WHERE season = 2023),
prospects AS (FROM ({COLLEGE_FEATURES}) WHERE draft_season = 2022)
{' UNION ALL '.join(_PROSPECT_RULES)}
"""

_PROFILED_SOURCES = [
    (
        "load_seasonal_stats",
        SEASONAL_STATS,
        "fantasy_points_ppr target_share air_yards_share",
    ),
    ("load_snap_shares", SNAP_SHARES, "avg_snap_pct"),
    ("load_combine_results", COMBINE_RESULTS, "forty vertical bench"),
    ("load_injury_seasons", INJURY_SEASONS, "games_missed ir_flag"),
    ("load_draft_picks", DRAFT_PICKS, "cfb_player_id"),
]

SOURCE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS row_count,
           count({column}) / nullif(count(*), 0) AS filled_share,
           avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT *, {'NULL' if column == 'cfb_player_id' else column}::DOUBLE AS x FROM ({source_sql}))
    """
    for source, source_sql, columns in _PROFILED_SOURCES
    for column in columns.split()
)

REJECTED_PAYLOADS = f"""
SELECT 'player_payloads' AS source, payload_id, NULL::INT AS season, NULL::VARCHAR AS category,
       NULL::INT AS http_status, 'unreadable' AS problem
FROM player_payloads WHERE NOT {_is_json('OBJECT')}
UNION ALL
SELECT 'stats_payloads', payload_id, season, NULL, http_status, if(http_status = 200, 'unreadable', 'failed')
FROM stats_payloads WHERE NOT ({_IS_VALID_STATS_PAYLOAD})
UNION ALL
SELECT 'college_payloads', payload_id, college_season, category, http_status,
       if(http_status = 200, 'unreadable', 'failed')
FROM college_payloads WHERE NOT {_IS_VALID_COLLEGE_PAYLOAD}
"""

SNAP_CROSSWALK = """
WITH reports AS (
    SELECT season, pfr_player_id AS id,
           (SELECT count(DISTINCT gsis_id) FROM player_ids WHERE pfr_id = pfr_player_id) AS players
    FROM snap_reports WHERE game_type = 'REG'
)
SELECT season, count(*) AS report_count, count(*) - count(id) AS null_id, count(id) FILTER (players = 0) AS unmapped,
       count(*) FILTER (players = 1) AS mapped, count(*) FILTER (players > 1) AS ambiguous,
       count(DISTINCT id) FILTER (players = 0) AS unmapped_ids
FROM reports GROUP BY season
"""
