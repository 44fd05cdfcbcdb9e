"""Declared schemas of the raw tables and of the JSON records inside them."""

_BOX_SCORE_SCHEMA = """targets DOUBLE, receptions DOUBLE, receiving_yards DOUBLE, receiving_tds DOUBLE,
    carries DOUBLE, rushing_yards DOUBLE, rushing_tds DOUBLE,
    passing_yards DOUBLE, passing_tds DOUBLE, interceptions DOUBLE"""

# Any column may be missing from a source. Only some seasonal stats extracts include wopr and position.
RAW_TABLE_SCHEMAS = {
    "seasonal_stats": f"""player_id STRING, season INT, season_type STRING, games INT, fantasy_points_ppr DOUBLE,
        {_BOX_SCORE_SCHEMA}, target_share DOUBLE, air_yards_share DOUBLE, wopr DOUBLE, wopr_x DOUBLE, wopr_y DOUBLE,
        racr DOUBLE, receiving_epa DOUBLE, rushing_epa DOUBLE, passing_epa DOUBLE, position STRING""",
    "weekly_stats": f"""player_id STRING, season INT, week INT, season_type STRING, recent_team STRING,
        {_BOX_SCORE_SCHEMA}, fantasy_points_ppr DOUBLE, snap_pct DOUBLE, loaded_at TIMESTAMP_NTZ""",
    "snap_reports": """pfr_player_id STRING, season INT, week INT, game_type STRING, team STRING,
        offense_snaps DOUBLE, offense_pct DOUBLE, loaded_at TIMESTAMP_NTZ""",
    "injury_reports": """gsis_id STRING, season INT, week INT, game_type STRING, team STRING,
        report_primary_injury STRING, report_status STRING, date_modified TIMESTAMP_NTZ""",
    "player_ids": """row_id BIGINT, gsis_id STRING, sleeper_id DOUBLE, pfr_id STRING, name STRING, position STRING,
        birthdate STRING, college STRING, height DOUBLE, weight DOUBLE""",
    "draft_picks": """row_id BIGINT, gsis_id STRING, season INT, pick INT, round INT, age DOUBLE, college STRING,
        cfb_player_id STRING, car_av DOUBLE""",
    "combine_results": """row_id BIGINT, pfr_id STRING, season INT, player_name STRING, draft_ovr DOUBLE,
        forty DOUBLE, wt DOUBLE, ht STRING, vertical DOUBLE, bench DOUBLE, cone DOUBLE, shuttle DOUBLE""",
    "player_payloads": "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING",
    "college_payloads": """payload_id BIGINT, college_season INT, category STRING, http_status INT,
        fetched_at TIMESTAMP_NTZ, payload STRING""",
    "stats_payloads": "payload_id BIGINT, player_id STRING, season INT, http_status INT, payload STRING",
}

# Non-null defaults for columns missing from a file. Injury files without game_type count as regular season.
MISSING_COLUMN_DEFAULTS = {"injury_reports": {"game_type": "REG"}}

RESPONSE_TABLES = ("player_payloads", "college_payloads", "stats_payloads")

PLATFORM_RECORD_SCHEMA = """full_name STRING, first_name STRING, last_name STRING, position STRING,
    fantasy_positions ARRAY<STRING>, team STRING, age INT, years_exp INT, birth_date STRING, college STRING,
    height STRING, weight STRING, status STRING, injury_status STRING, depth_chart_order INT,
    search_rank BIGINT, number INT"""

COLLEGE_RECORD_SCHEMA = "playerId STRING, player STRING, team STRING, conference STRING, statType STRING, stat STRING"
