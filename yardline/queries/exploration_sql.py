"""DuckDB SQL equivalents of the exploration queries, run against views of the raw tables."""

from yardline.queries.landing_sql import ROSTERS, SEASONAL_STATS
from yardline.queries.linking_sql import deduplicate_sql

AGE_AT_SEASON = """CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birth_date >= '0001'
    THEN round((make_date(season, 9, 1) - try_cast(birth_date AS DATE)) / 365.25::DOUBLE, 1) END"""


def pearson_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of two non-null columns. The result is null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def histogram_sql(source_sql: str, column: str, num_bins: int) -> str:
    """Build SQL for an equal-width histogram of a column per position."""
    return f"""
    WITH points AS (SELECT position, {column} AS x FROM ({source_sql}) WHERE position IS NOT NULL AND {column} IS NOT NULL),
    ranges AS (
        SELECT position, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
               count(*) AS position_count, median(x) AS position_median
        FROM points GROUP BY position
    ),
    binned AS (
        SELECT position, least(floor((x - lo) / (hi - lo) * {num_bins}), {num_bins} - 1)::INT AS bin, count(*) AS n
        FROM points JOIN ranges USING (position) GROUP BY ALL
    )
    SELECT position, bin, lo + bin * (hi - lo) / {num_bins} AS bin_low, lo + (bin + 1) * (hi - lo) / {num_bins} AS bin_high,
           coalesce(n, 0) AS bin_count, position_count, position_median
    FROM (SELECT *, unnest(range({num_bins}))::INT AS bin FROM ranges) LEFT JOIN binned USING (position, bin)
    """


EXPLORATION_PANEL = f"""
SELECT s.*, name AS full_name, position, {AGE_AT_SEASON} AS age_at_season
FROM ({SEASONAL_STATS}) s LEFT JOIN ({deduplicate_sql(ROSTERS, 'player_id')}) USING (player_id)
"""

PANEL_COUNTS = f"""
SELECT dimension, dimension_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, dimension_value)::INT AS count_rank
FROM (SELECT season::VARCHAR AS season, position FROM ({EXPLORATION_PANEL}))
UNPIVOT (dimension_value FOR dimension IN (season, position))
GROUP BY dimension, dimension_value
"""

PANEL_DESCRIPTION = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE (player_id, season_type, full_name, position))::DOUBLE FROM ({EXPLORATION_PANEL}))
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

POINTS_HISTOGRAM = histogram_sql(EXPLORATION_PANEL, "fantasy_points_ppr", 30)

_POINTS_WITH_AGE = f"SELECT position, round_even(age_at_season, 0)::INT AS age, fantasy_points_ppr AS x FROM ({EXPLORATION_PANEL})"

AGE_CURVES = f"""
SELECT position, age, median(x) AS median_points
FROM ({_POINTS_WITH_AGE}) WHERE position IS NOT NULL AND age BETWEEN 21 AND 36 GROUP BY position, age
"""

RUNNING_BACK_AGE_CLIFF = f"""
SELECT age, count(x) AS season_count, median(x) AS median_points
FROM ({_POINTS_WITH_AGE}) WHERE position = 'RB' AND age BETWEEN 21 AND 33 GROUP BY age HAVING count(x) >= 5
"""

_SEASON_PAIRS = f"""
SELECT *, coalesce(wopr_y, wopr_x) AS wopr,
       lead(fantasy_points_ppr) OVER (PARTITION BY player_id ORDER BY season) AS ppr_next
FROM ({EXPLORATION_PANEL}) QUALIFY fantasy_points_ppr IS NOT NULL AND ppr_next IS NOT NULL
"""

YEAR_OVER_YEAR_CONSISTENCY = f"""
SELECT position, count(*) AS pair_count, {pearson_sql('fantasy_points_ppr', 'ppr_next')} AS correlation
FROM ({_SEASON_PAIRS}) WHERE position IS NOT NULL GROUP BY position
"""

_CORRELATION_COLUMNS = (
    """fantasy_points_ppr ppr_next targets receptions receiving_yards receiving_tds
    target_share air_yards_share wopr age_at_season""".split()
)

RECEIVER_CORRELATIONS = (
    f"WITH receivers AS (FROM ({_SEASON_PAIRS}) WHERE position = 'WR')"
    + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count, {pearson_sql(a, b)} AS correlation
    FROM receivers WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in _CORRELATION_COLUMNS for b in _CORRELATION_COLUMNS)
)

TARGET_SHARE_SIGNAL = f"""
SELECT position, count(*) AS pair_count, {pearson_sql('target_share', 'ppr_next')} AS correlation
FROM ({_SEASON_PAIRS}) WHERE position IN ('WR', 'TE') AND target_share IS NOT NULL GROUP BY position
"""

TOP_SCORERS = f"""
SELECT row_number() OVER (ORDER BY fantasy_points_ppr DESC NULLS LAST, player_id)::INT AS points_rank,
       player_id, full_name, position, fantasy_points_ppr, target_share, age_at_season
FROM ({EXPLORATION_PANEL}) WHERE season = 2023 QUALIFY points_rank <= 20
"""

_REPORTS = {
    "describe_panel": PANEL_DESCRIPTION,
    "points_histogram": POINTS_HISTOGRAM,
    "age_curves": AGE_CURVES,
    "rb_age_cliff": RUNNING_BACK_AGE_CLIFF,
    "year_over_year_consistency": YEAR_OVER_YEAR_CONSISTENCY,
    "wr_correlation_matrix": RECEIVER_CORRELATIONS,
    "target_share_signal": TARGET_SHARE_SIGNAL,
    "top_scorers": TOP_SCORERS,
    "build_exploration_panel": EXPLORATION_PANEL,
}

_REPORT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in _REPORTS.items()
)

REPORT_SIZES = f"""
SELECT *, (SELECT count(position) / nullif(count(*), 0) FROM ({EXPLORATION_PANEL})) AS position_coverage
FROM ({_REPORT_ROW_COUNTS})
"""
