"""DuckDB SQL equivalents of the panel queries, run against views of the raw tables."""

from yardline.queries.exploration_sql import (
    AGE_AT_SEASON,
    EXPLORATION_PANEL,
    histogram_sql,
)
from yardline.queries.landing_sql import (
    INJURY_SEASONS,
    PLATFORM_PLAYERS,
    ROSTERS,
    SEASONAL_STATS,
    SNAP_SHARES,
)
from yardline.queries.linking_sql import (
    COLLEGE_LINKS,
    COMBINE_PROFILES,
    DRAFT_CAPITAL,
    deduplicate_sql,
)

NON_FEATURE_COLUMNS = (
    "player_id, full_name, position, season, dynasty_value, ppr_pts_next, age_discount"
)

BASE_PANEL = f"""
WITH players AS (
    SELECT * REPLACE (trunc(sleeper_id)::BIGINT::VARCHAR AS sleeper_id) FROM ({deduplicate_sql(ROSTERS, 'player_id')})
)
SELECT s.* EXCLUDE (wopr_x, wopr_y, racr, receiving_epa, rushing_epa, passing_epa),
       coalesce(wopr_y, wopr_x) AS wopr, racr, receiving_epa, rushing_epa, passing_epa,
       r.name AS full_name, r.position, r.birth_date, r.height, r.weight, r.college, r.sleeper_id, r.pfr_id,
       status, injury_status, depth_chart_order, search_rank, avg_snap_pct, {AGE_AT_SEASON} AS age_at_season
FROM ({SEASONAL_STATS}) s
LEFT JOIN players r USING (player_id)
LEFT JOIN (SELECT sleeper_id, status, injury_status, depth_chart_order, search_rank FROM ({PLATFORM_PLAYERS}))
    USING (sleeper_id)
LEFT JOIN ({SNAP_SHARES}) USING (player_id, season)
WHERE games >= 4
"""

CLEAN_PANEL = f"""
SELECT * FROM ({BASE_PANEL})
LEFT JOIN ({DRAFT_CAPITAL}) USING (player_id)
LEFT JOIN ({COMBINE_PROFILES}) USING (player_id)
LEFT JOIN ({INJURY_SEASONS}) USING (player_id, season)
LEFT JOIN (SELECT * EXCLUDE (name_key, draft_season, college_player_id, team) FROM ({COLLEGE_LINKS})) USING (player_id)
"""

HISTORY_FEATURES = f"""
SELECT player_id, season, coalesce(season = draft_season, false)::INT AS is_rookie,
       coalesce(lag(fantasy_points_ppr) OVER career, 0) AS ppr_pts_prev1,
       coalesce(lag(fantasy_points_ppr, 2) OVER career, 0) AS ppr_pts_prev2,
       coalesce(lag(games_missed) OVER career, 0) AS games_missed_prev1,
       coalesce(lag(ir_flag) OVER career, 0) AS ir_flag_prev1,
       coalesce(avg(games_missed) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS career_games_missed_rate
FROM ({SEASONAL_STATS})
LEFT JOIN ({INJURY_SEASONS}) USING (player_id, season)
LEFT JOIN ({DRAFT_CAPITAL}) USING (player_id)
WHERE games >= 4
WINDOW career AS (PARTITION BY player_id ORDER BY season)
"""

_LABELS_TEMPLATE = """
WITH ahead AS (
    SELECT player_id, season,
           lead(fantasy_points_ppr) OVER career AS ppr_pts_next, lead(games) OVER career AS games_next,
           lead(fantasy_points_ppr, 2) OVER career AS ppr_pts_next2, lead(games, 2) OVER career AS games_next2,
           age_at_season, 1 / (1 + 0.04::DOUBLE * if(age_at_season <= 22, 0, age_at_season - 22)) AS age_discount,
           ppr_pts_next IS NOT NULL AND season <= max(season) OVER () - 2 AS has_next_season
    FROM ({panel}) WHERE games >= 4
    WINDOW career AS (PARTITION BY player_id ORDER BY season)
)
SELECT *, CASE WHEN ppr_pts_next IS NOT NULL AND ppr_pts_next2 IS NOT NULL
               THEN (0.4 * ppr_pts_next + 0.6 * ppr_pts_next2) * age_discount
               WHEN has_next_season THEN ppr_pts_next * age_discount END AS dynasty_value
FROM ahead
"""

FUTURE_VALUE_LABELS = _LABELS_TEMPLATE.format(panel=EXPLORATION_PANEL)

LABEL_CHANGES = f"""
WITH earlier AS ({_LABELS_TEMPLATE.format(panel=f"FROM ({EXPLORATION_PANEL}) WHERE season <= 2024")})
SELECT player_id, season, previous.dynasty_value AS previous_dynasty_value, final.dynasty_value,
       CASE WHEN previous.dynasty_value IS NULL THEN 'added'
            WHEN abs(final.dynasty_value - previous.dynasty_value) > 0.000001 THEN 'relabelled'
            ELSE 'same' END AS change
FROM ({FUTURE_VALUE_LABELS}) final LEFT JOIN (FROM earlier WHERE has_next_season) previous USING (player_id, season)
WHERE final.has_next_season AND final.dynasty_value IS NOT NULL
"""

USAGE_FEATURES = f"""
SELECT player_id, season,
       (coalesce(receiving_tds, 0) + coalesce(rushing_tds, 0) + coalesce(passing_tds, 0)) / nullif(games, 0) AS td_rate,
       targets / nullif(games, 0) AS targets_per_game, carries / nullif(games, 0) AS carries_per_game,
       fantasy_points_ppr / nullif(games, 0) AS ppr_per_game,
       if(position = 'QB', 1, 0) AS pos_qb, if(position = 'RB', 1, 0) AS pos_rb,
       if(position = 'WR', 1, 0) AS pos_wr, if(position = 'TE', 1, 0) AS pos_te
FROM ({EXPLORATION_PANEL})
"""

MULTI_YEAR_TARGETS = f"""
WITH seasons AS ({SEASONAL_STATS})
SELECT s.player_id, s.season,
       CASE WHEN s.season + 2 <= (SELECT max(season) FROM seasons)
            THEN coalesce(sum(later.fantasy_points_ppr) FILTER (later.season <= s.season + 2), 0) END AS points_2y,
       CASE WHEN s.season + 3 <= (SELECT max(season) FROM seasons)
            THEN coalesce(sum(later.fantasy_points_ppr) FILTER (later.season <= s.season + 3), 0) END AS points_3y
FROM seasons s LEFT JOIN seasons later ON later.player_id = s.player_id AND later.season > s.season
WHERE s.games >= 4
GROUP BY s.player_id, s.season
"""


def _build_model_table_query(
    panel_sql: str, history_sql: str, prospect_features: str
) -> str:
    return f"""
    SELECT player_id, full_name, position, season, dynasty_value, ppr_pts_next, age_discount,
           is_rookie, panel.age_at_season, ppr_pts_prev1, ppr_pts_prev2, fantasy_points_ppr, ppr_per_game, td_rate,
           target_share, air_yards_share, wopr, targets_per_game, carries_per_game, avg_snap_pct,
           receiving_epa, rushing_epa, passing_epa, racr, games_missed_prev1, career_games_missed_rate, ir_flag_prev1,
           {prospect_features} pos_qb, pos_rb, pos_wr, pos_te
    FROM ({panel_sql}) panel
    JOIN ({history_sql}) USING (player_id, season)
    JOIN ({FUTURE_VALUE_LABELS}) USING (player_id, season)
    JOIN ({USAGE_FEATURES}) USING (player_id, season)
    WHERE has_next_season AND dynasty_value IS NOT NULL AND panel.age_at_season IS NOT NULL
    """


_BASE_HISTORY = f"""
SELECT player_id, season, (season = min(season) OVER (PARTITION BY player_id))::INT AS is_rookie,
       ppr_pts_prev1, ppr_pts_prev2,
       0::BIGINT AS games_missed_prev1, 0::DOUBLE AS career_games_missed_rate, 0 AS ir_flag_prev1
FROM ({HISTORY_FEATURES})
"""

BASE_MODEL_TABLE = _build_model_table_query(BASE_PANEL, _BASE_HISTORY, "")

MODEL_TABLE = _build_model_table_query(
    CLEAN_PANEL,
    HISTORY_FEATURES,
    """draft_pick, draft_round, age_at_draft, is_undrafted,
       combine_forty, combine_weight, combine_height, combine_vertical, combine_bench,
       college_rec_yards, college_rec_tds, college_targets, college_rush_yards, college_rush_tds,
       college_dominator_rate, college_years,
       college_pass_yards, college_pass_tds, college_pass_ints, college_pass_atts,""",
)


def _count_non_nulls(query: str) -> str:
    """Build SQL returning the non-null count (``filled``) and row count (``total``) per column of ``query``."""
    return f"""
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM ({query}))
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total))))
    """


PANEL_NULL_PROFILE = f"""
SELECT column_name, total - filled AS null_count, null_count / nullif(total, 0) AS null_share,
       row_number() OVER (ORDER BY filled, column_name)::INT AS null_rank
FROM ({_count_non_nulls(CLEAN_PANEL)})
"""

_JOIN_INDICATOR_COLUMNS = """['position', 'status', 'avg_snap_pct', 'draft_pick', 'draft_round', 'age_at_draft', 'is_undrafted',
    'combine_forty', 'combine_weight', 'combine_vertical', 'games_missed', 'ir_flag',
    'college_rec_yards', 'college_dominator_rate']"""

PANEL_JOIN_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{name}' AS panel, column_name, filled IS NOT NULL AS present,
           filled AS filled_count, filled / nullif(total, 0) AS filled_share
    FROM (SELECT unnest({_JOIN_INDICATOR_COLUMNS}) AS column_name) LEFT JOIN ({_count_non_nulls(panel_sql)}) USING (column_name)
    """ for name, panel_sql in (("base", BASE_PANEL), ("full", CLEAN_PANEL)))

MODEL_TABLE_COUNTS = f"""
SELECT dimension, dimension_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, dimension_value)::INT AS count_rank
FROM (SELECT season::VARCHAR AS season, position, is_rookie::VARCHAR AS is_rookie FROM ({MODEL_TABLE}))
UNPIVOT (dimension_value FOR dimension IN (season, position, is_rookie))
GROUP BY dimension, dimension_value
"""

_SUMMARY_COLUMNS = """dynasty_value age_discount combine_forty combine_weight combine_height combine_vertical combine_bench
    college_rec_yards college_rec_tds college_targets college_rush_yards college_rush_tds"""

MODEL_COLUMN_TOTALS = f"WITH model AS ({MODEL_TABLE})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum({name}), 0) AS total,
           avg({name}) AS mean_value, min({name}) AS min_value, max({name}) AS max_value
    FROM model
    """ for name in _SUMMARY_COLUMNS.split())

FEATURE_AVAILABILITY = f"""
WITH v1 AS ({_count_non_nulls(BASE_MODEL_TABLE)}), v2 AS ({_count_non_nulls(f'SELECT * EXCLUDE ({NON_FEATURE_COLUMNS}) FROM ({MODEL_TABLE})')})
SELECT 'v1' AS run, column_name AS feature, v1.total IS NOT NULL AS available,
       (v1.total - v1.filled) / nullif(v1.total, 0) AS null_share
FROM v2 LEFT JOIN v1 USING (column_name)
UNION ALL SELECT 'v2', column_name, true, (total - filled) / nullif(total, 0) FROM v2
"""

MODEL_TABLE_RULES = f"""
WITH model AS ({MODEL_TABLE})
SELECT *, violations = 0 AS passed FROM (
    SELECT 'label_filled' AS rule, count(*) AS checked, count(*) - count(dynasty_value) AS violations FROM model
    UNION ALL SELECT 'next_points_filled', count(*), count(*) - count(ppr_pts_next) FROM model
    UNION ALL SELECT 'age_filled', count(*), count(*) - count(age_at_season) FROM model
    UNION ALL SELECT 'rookie_lag_zero', count(*), count(*) FILTER (ppr_pts_prev1 != 0) FROM model WHERE is_rookie = 1
)
"""

ROOKIE_PREVIEW = f"""
SELECT player_id, full_name, position, season, draft_pick, age_at_draft, college_rec_yards, ppr_pts_next,
       row_number() OVER (ORDER BY player_id, season)::INT AS place
FROM ({MODEL_TABLE}) WHERE is_rookie = 1 QUALIFY place <= 10
"""

ROOKIE_PRIOR_POINTS = f"""
SELECT ppr_pts_prev1, count(*) AS row_count FROM ({MODEL_TABLE}) WHERE is_rookie = 1 GROUP BY ALL
"""

NEXT_POINTS_HISTOGRAM = histogram_sql(
    f"""
    SELECT position, ppr_pts_next FROM ({FUTURE_VALUE_LABELS}) JOIN ({EXPLORATION_PANEL}) USING (player_id, season)
    WHERE has_next_season AND dynasty_value IS NOT NULL
    """,
    "ppr_pts_next",
    25,
)
