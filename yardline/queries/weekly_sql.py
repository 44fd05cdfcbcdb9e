"""DuckDB SQL equivalents of the weekly stats queries, run against views of the raw tables."""

from yardline.queries.landing_sql import SEASONAL_STATS, WEEKLY_STATS

_DEDUP_ORDER_COLUMNS = """loaded_at recent_team targets receptions receiving_yards receiving_tds carries rushing_yards
    rushing_tds passing_yards passing_tds interceptions fantasy_points_ppr snap_pct""".split()

LATEST_WEEKLY_STATS = f"""
SELECT * FROM ({WEEKLY_STATS}) WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id, season, week ORDER BY {', '.join(f'{name} DESC NULLS LAST' for name in _DEDUP_ORDER_COLUMNS)}) = 1
"""

WEEKLY_SNAP_SHARES = f"""
SELECT player_id, season, avg(snap_pct) AS avg_snap_pct
FROM ({WEEKLY_STATS}) WHERE player_id IS NOT NULL AND snap_pct IS NOT NULL GROUP BY player_id, season
"""

WEEKLY_CONSISTENCY = f"""
SELECT player_id, season, count(*) AS weeks, avg(x) AS mean_points, stddev_samp(x) AS std_points,
       min(x) AS min_points, median(x) AS median_points, max(x) AS max_points
FROM (SELECT player_id, season, fantasy_points_ppr AS x FROM ({LATEST_WEEKLY_STATS})) WHERE x IS NOT NULL
GROUP BY player_id, season
"""

TEAM_CONTEXT = f"""
SELECT player_id, season, team, weeks, team_games,
       team_targets / team_games AS team_targets_per_game, team_carries / team_games AS team_carries_per_game,
       team_passing / team_games AS team_passing_yards_per_game,
       team_rushing / team_games AS team_rushing_yards_per_game,
       own_targets / nullif(team_targets, 0) AS share_of_targets,
       own_carries / nullif(team_carries, 0) AS share_of_carries
FROM (
    SELECT player_id, season, week, recent_team AS team,
           count(*) OVER stint AS weeks, count(DISTINCT week) OVER offense AS team_games,
           sum(coalesce(targets, 0)) OVER stint AS own_targets, sum(coalesce(targets, 0)) OVER offense AS team_targets,
           sum(coalesce(carries, 0)) OVER stint AS own_carries, sum(coalesce(carries, 0)) OVER offense AS team_carries,
           sum(coalesce(passing_yards, 0)) OVER offense AS team_passing,
           sum(coalesce(rushing_yards, 0)) OVER offense AS team_rushing
    FROM ({LATEST_WEEKLY_STATS}) WHERE recent_team IS NOT NULL
    WINDOW offense AS (PARTITION BY season, recent_team), stint AS (PARTITION BY season, recent_team, player_id)
)
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY weeks DESC, week DESC) = 1
"""

SEASON_RECONCILIATION = f"""
WITH published AS (SELECT player_id, season, season_type, fantasy_points_ppr AS season_points FROM ({SEASONAL_STATS})),
summed AS (
    SELECT player_id, season, count(*) AS n, sum(fantasy_points_ppr) AS weekly_points
    FROM ({LATEST_WEEKLY_STATS}) GROUP BY ALL
)
SELECT player_id, season,
       CASE WHEN season_type IS NULL THEN 'only_weekly' WHEN n IS NULL THEN 'only_seasonal' ELSE 'differs' END
           AS finding,
       coalesce(n, 0) AS weeks, season_points, weekly_points
FROM published FULL JOIN summed USING (player_id, season)
WHERE finding != 'differs'
   OR (season_points IS NULL) != (weekly_points IS NULL)
   OR abs(season_points - weekly_points) > 0.005
"""
