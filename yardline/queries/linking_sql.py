"""DuckDB SQL equivalents of the record linkage queries, run against views of the raw tables."""

from yardline.queries.landing_sql import (
    COLLEGE_FEATURES,
    COMBINE_RESULTS,
    DECIMAL_PATTERN,
    DRAFT_PICKS,
    ROSTERS,
)


def deduplicate_sql(source_sql: str, key: str) -> str:
    """Return SQL that deduplicates by ``key``, keeping the row with the lowest row_id."""
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id) = 1"


def _name_key_sql(name_column: str) -> str:
    key_expr = f"trim(regexp_replace(regexp_replace(lower(coalesce({name_column}, '')), '[^a-z ]', '', 'g'), ' +', ' ', 'g'))"
    for suffix in ("jr", "sr", "ii", "iii", "iv"):
        key_expr = f"regexp_replace({key_expr}, ' {suffix}$', '')"
    return key_expr


NAME_KEYS = f"SELECT row_id, name, {_name_key_sql('name')} AS name_key FROM player_ids"

IDENTITY_GROUPS = """
WITH RECURSIVE links(here, there) AS (
    SELECT a.row_id, b.row_id FROM player_ids a JOIN player_ids b USING (gsis_id)
    UNION SELECT a.row_id, b.row_id FROM player_ids a JOIN player_ids b USING (pfr_id)
    UNION SELECT a.row_id, b.row_id FROM player_ids a JOIN player_ids b USING (sleeper_id) WHERE NOT isnan(sleeper_id)
),
reachable(row_id, other) AS (
    SELECT row_id, row_id FROM player_ids
    UNION SELECT row_id, there FROM reachable JOIN links ON here = other
),
members AS (SELECT row_id, min(other) AS group_id FROM reachable GROUP BY row_id)
SELECT row_id, group_id, count(*) OVER same_group AS group_rows,
       count(DISTINCT gsis_id) OVER same_group AS group_players, group_players > 1 AS in_conflict
FROM members JOIN player_ids USING (row_id)
WINDOW same_group AS (PARTITION BY group_id)
"""

DRAFT_CAPITAL = f"""
SELECT player_id, pick AS draft_pick, round AS draft_round, age AS age_at_draft, season AS draft_season,
       cfb_player_id, (pick IS NULL)::INT AS is_undrafted
FROM (SELECT DISTINCT player_id FROM seasonal_stats)
LEFT JOIN ({deduplicate_sql(DRAFT_PICKS, 'player_id')}) USING (player_id)
"""

COMBINE_PROFILES = f"""
SELECT player_id, forty AS combine_forty, wt AS combine_weight,
       CASE WHEN regexp_full_match(ht, ' *[0-9]+ *- *[0-9]+ *')
            THEN 12 * try_cast(split_part(ht, '-', 1) AS DOUBLE) + try_cast(split_part(ht, '-', 2) AS DOUBLE)
            WHEN regexp_full_match(ht, {DECIMAL_PATTERN}) THEN try_cast(ht AS DOUBLE) END AS combine_height,
       vertical AS combine_vertical, bench AS combine_bench
FROM ({deduplicate_sql(f'FROM ({ROSTERS}) WHERE pfr_id IS NOT NULL', 'player_id')})
JOIN ({deduplicate_sql(COMBINE_RESULTS, 'pfr_id')}) USING (pfr_id)
"""

_CANDIDATES_AND_PROSPECTS = f"""
candidates AS (
    SELECT player_id, {_name_key_sql('name')} AS name_key, season AS draft_season
    FROM ({deduplicate_sql(ROSTERS, 'player_id')}) JOIN ({deduplicate_sql(DRAFT_PICKS, 'player_id')}) USING (player_id)
    WHERE name_key != ''
),
prospects AS (
    SELECT *, {_name_key_sql('player_name')} AS college_name_key FROM ({COLLEGE_FEATURES}) WHERE college_name_key != ''
)
"""

COLLEGE_LINKS = f"""
WITH {_CANDIDATES_AND_PROSPECTS}
SELECT player_id, name_key, draft_season, cfb_player_id AS college_player_id, team,
       college_rec_yards, college_rec_tds, college_targets, college_rush_yards, college_rush_tds, college_rush_atts,
       college_dominator_rate, college_years, college_pass_yards, college_pass_tds, college_pass_ints, college_pass_atts
FROM candidates JOIN prospects USING (draft_season)
WHERE name_key = college_name_key
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY college_rec_yards DESC, cfb_player_id, team) = 1
"""

FUZZY_COLLEGE_LINKS = f"""
WITH {_CANDIDATES_AND_PROSPECTS},
nearest AS (
    SELECT player_id, name_key, draft_season, cfb_player_id AS college_player_id, team, college_name_key,
           levenshtein(name_key, college_name_key)::INT AS distance
    FROM candidates JOIN prospects USING (draft_season)
    WHERE distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY distance, college_rec_yards DESC, cfb_player_id, team) = 1
)
SELECT * FROM nearest WHERE distance > 0
"""

TOP_COLLEGE_RECEIVERS = f"""
SELECT row_number() OVER (ORDER BY college_rec_yards DESC, draft_season, cfb_player_id, team)::INT AS yards_rank,
       cfb_player_id, player_name, team, draft_season, college_rec_yards, college_rec_tds, college_dominator_rate
FROM ({COLLEGE_FEATURES}) WHERE draft_season BETWEEN 2016 AND 2024
QUALIFY yards_rank <= 15
"""

COLLEGE_CLASS_SUMMARY = f"""
SELECT draft_season, count(*) AS row_count, count(DISTINCT cfb_player_id) AS player_count,
       avg(college_years) AS mean_college_years
FROM ({COLLEGE_FEATURES}) GROUP BY draft_season
"""
