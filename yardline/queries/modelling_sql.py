"""DuckDB SQL equivalents of the modelling queries, run against views of the raw tables.

Ridge weights are computed by Gauss-Jordan elimination in a recursive CTE. Tree models and the
minimum-norm least-squares fit have no SQL equivalent.
"""

from yardline.plans.features import FEATURES
from yardline.queries.exploration_sql import pearson_sql
from yardline.queries.landing_sql import DRAFT_PICKS, ROSTERS, SEASONAL_STATS
from yardline.queries.linking_sql import (
    COLLEGE_LINKS,
    COMBINE_PROFILES,
    NAME_KEYS,
    deduplicate_sql,
)
from yardline.queries.panels_sql import (
    CLEAN_PANEL,
    FUTURE_VALUE_LABELS,
    HISTORY_FEATURES,
    MODEL_TABLE,
    NON_FEATURE_COLUMNS,
    USAGE_FEATURES,
)

_SPLIT = "CASE WHEN season <= 2021 THEN 'train' WHEN season = 2022 THEN 'validation' ELSE 'test' END"

_METRIC_AGGREGATES = """count(*) AS row_count, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ** 2)) AS rmse,
    CASE WHEN count(*) < 2 THEN NULL WHEN min(actual) = max(actual) THEN (mae = 0)::DOUBLE
         ELSE 1 - avg((predicted - actual) ** 2) / var_pop(actual) END AS r2"""

TIME_SPLIT = f"""
SELECT player_id, season, {_SPLIT} AS split, dynasty_value, * EXCLUDE ({NON_FEATURE_COLUMNS})
FROM ({MODEL_TABLE}) WHERE season <= 2023
"""

BASELINE_METRICS = f"""
SELECT {_SPLIT} AS split, {_METRIC_AGGREGATES}
FROM (
    SELECT season, dynasty_value AS actual, ppr_pts_prev1 AS predicted
    FROM ({FUTURE_VALUE_LABELS}) JOIN ({HISTORY_FEATURES}) USING (player_id, season)
    WHERE has_next_season AND dynasty_value IS NOT NULL AND season IN (2022, 2023)
)
GROUP BY split
"""


def _unpivot_features(source_sql: str) -> str:
    """Return SQL that unpivots to one row per player, season and feature, with the value as x and the label as y."""
    return f"""
    FROM (
        SELECT player_id, season, position, dynasty_value AS y, COLUMNS(* EXCLUDE ({NON_FEATURE_COLUMNS}))::DOUBLE
        FROM ({source_sql})
    )
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (player_id, season, position, y))))
    """


_GLOBAL_FIT = (
    "SELECT 'all' AS fit, season <= 2021 AS trains, * FROM cells WHERE season <= 2023"
)


def _build_scaling_ctes(
    assignment_sql: str = _GLOBAL_FIT, model_table_sql: str = MODEL_TABLE
) -> str:
    """Build the CTEs through ``scaled``. ``assignment_sql`` adds a fit ID and training flag to each unpivoted row."""
    return f"""
    model AS MATERIALIZED ({model_table_sql}),
    cells AS MATERIALIZED ({_unpivot_features('FROM model')}),
    assigned AS MATERIALIZED ({assignment_sql}),
    medians AS (
        SELECT fit, feature, count(x) AS filled_count, median(x) AS fill_value
        FROM assigned WHERE trains GROUP BY fit, feature HAVING count(x) > 0
    ),
    learned AS MATERIALIZED (
        SELECT fit, feature, filled_count, fill_value, avg(coalesce(x, fill_value)) AS center,
               if(min(x) = max(x), 1, stddev_pop(coalesce(x, fill_value))) AS scale
        FROM assigned JOIN medians USING (fit, feature) WHERE trains GROUP BY fit, feature, filled_count, fill_value
    ),
    scaled AS MATERIALIZED (
        SELECT assigned.*, (coalesce(x, fill_value) - center) / scale AS z
        FROM assigned JOIN learned USING (fit, feature)
    )
    """


def _build_ridge_ctes(
    assignment_sql: str = _GLOBAL_FIT, model_table_sql: str = MODEL_TABLE
) -> str:
    """Build the CTEs through ``predictions``, which holds actual and predicted values for all non-training rows."""
    return f"""
    WITH RECURSIVE {_build_scaling_ctes(assignment_sql, model_table_sql)},
    places AS (SELECT fit, feature, row_number() OVER (PARTITION BY fit ORDER BY feature) AS place FROM learned),
    products AS (
        SELECT fit, a.feature, b.feature AS other,
               sum(a.z * b.z) + (a.feature = b.feature)::INT AS lhs, sum(a.z * a.y) AS rhs
        FROM scaled a JOIN scaled b USING (fit, player_id, season) WHERE a.trains GROUP BY fit, a.feature, b.feature
    ),
    equations(fit, feature, place, step, line) AS (
        SELECT fit, feature, place, 0, list_append(list(lhs ORDER BY other), any_value(rhs))
        FROM products JOIN places USING (fit, feature) GROUP BY fit, feature, place
        UNION ALL
        SELECT e.fit, e.feature, e.place, e.step + 1,
               list_transform(e.line, lambda v, j: if(
                   e.place = p.place, v / p.line[p.place], v - e.line[p.place] * p.line[j] / p.line[p.place]))
        FROM equations e JOIN equations p ON p.fit = e.fit AND p.place = e.step + 1
    ),
    weights AS (SELECT fit, feature, arg_max(line[-1], step) AS weight FROM equations GROUP BY fit, feature),
    intercepts AS (
        SELECT fit, avg(y) AS intercept, count(DISTINCT (player_id, season)) AS train_rows
        FROM scaled WHERE trains GROUP BY fit
    ),
    predictions AS MATERIALIZED (
        SELECT fit, player_id, season, position, train_rows, count(*)::INT AS feature_count,
               y AS actual, intercept + sum(weight * z) AS predicted
        FROM scaled JOIN weights USING (fit, feature) JOIN intercepts USING (fit)
        WHERE NOT trains GROUP BY fit, player_id, season, position, train_rows, y, intercept
    )
    """


FEATURE_STATISTICS = f"WITH {_build_scaling_ctes()} SELECT * EXCLUDE (fit) FROM learned"

SCALED_FEATURES = f"""
WITH {_build_scaling_ctes()}
SELECT player_id, season, {_SPLIT} AS split, y AS dynasty_value,
       {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
FROM scaled GROUP BY player_id, season, y
"""

RIDGE_PREDICTIONS = f"""
{_build_ridge_ctes()}
SELECT player_id, season, {_SPLIT} AS split, actual AS actual_dynasty_value, predicted AS predicted_dynasty_value
FROM predictions
"""

OVERALL_RANKING = f"""
{_build_ridge_ctes()}
SELECT player_id, full_name, position, season, is_rookie, actual AS actual_dynasty_value,
       predicted AS predicted_dynasty_value, predicted - actual AS error,
       row_number() OVER (ORDER BY predicted DESC, player_id) AS predicted_rank
FROM predictions JOIN model USING (player_id, season, position) WHERE season = 2023
"""

POSITION_RANKINGS = f"""
SELECT *, row_number() OVER (PARTITION BY position ORDER BY predicted_rank)::INT AS position_rank
FROM ({OVERALL_RANKING}) QUALIFY position_rank <= 10
"""

ROOKIE_RANKINGS = f"""
SELECT *, row_number() OVER (ORDER BY predicted_rank)::INT AS rookie_rank
FROM ({OVERALL_RANKING}) WHERE is_rookie = 1 QUALIFY rookie_rank <= 15
"""

LARGEST_ERRORS = f"""
SELECT *, abs(error) AS abs_error, row_number() OVER (ORDER BY abs(error) DESC, predicted_rank)::INT AS error_rank
FROM ({OVERALL_RANKING}) QUALIFY error_rank <= 15
"""

COHORT_METRICS = f"""
{_build_ridge_ctes()}
SELECT CASE is_rookie WHEN 1 THEN 'rookies' WHEN 0 THEN 'veterans' ELSE 'all' END AS cohort, {_METRIC_AGGREGATES}
FROM predictions JOIN model USING (player_id, season) WHERE season = 2023 GROUP BY ROLLUP (is_rookie)
"""

POSITION_FIT = f"""
{_build_ridge_ctes()}
SELECT position, count(*) AS row_count, {pearson_sql('actual', 'predicted')} AS correlation
FROM predictions WHERE season = 2023 GROUP BY position
"""

_LATEST_SEASON_ROWS = f"""
SELECT player_id, full_name, position, season, search_rank, {', '.join(FEATURES)}
FROM (FROM ({CLEAN_PANEL}) QUALIFY season = max(season) OVER ())
JOIN ({HISTORY_FEATURES}) USING (player_id, season) JOIN ({USAGE_FEATURES}) USING (player_id, season)
WHERE age_at_season IS NOT NULL
"""

_UNLABELLED = f"""
SELECT * EXCLUDE (search_rank), NULL::DOUBLE AS dynasty_value, NULL AS ppr_pts_next, NULL AS age_discount
FROM ({_LATEST_SEASON_ROWS})"""

DRAFT_BOARD = f"""
{_build_ridge_ctes(f"{_GLOBAL_FIT} AND season <= 2021 UNION ALL SELECT 'all', false, * FROM ({_unpivot_features(_UNLABELLED)})")}
SELECT player_id, full_name, position, season, is_rookie, predicted AS predicted_dynasty_value,
       row_number() OVER (ORDER BY predicted DESC, player_id) AS predicted_rank
FROM predictions JOIN ({_LATEST_SEASON_ROWS}) USING (player_id, season, position)
"""

MARKET_VALUE_GAPS = f"""
SELECT player_id, full_name, position, predicted_dynasty_value, search_rank,
       row_number() OVER (ORDER BY predicted_rank) AS model_rank,
       row_number() OVER (ORDER BY search_rank, player_id) AS market_rank, market_rank - model_rank AS rank_gap
FROM ({DRAFT_BOARD}) JOIN (SELECT player_id, season, search_rank FROM ({CLEAN_PANEL})) USING (player_id, season)
WHERE search_rank IS NOT NULL
"""

_FIT_PER_DROPPED_GROUP = """
SELECT fit, season <= 2021 AS trains, cells.*
FROM cells JOIN (SELECT unnest(['none', 'injury', 'draft', 'combine', 'college']) AS fit) ON NOT CASE fit
    WHEN 'injury' THEN feature IN ('games_missed_prev1', 'career_games_missed_rate', 'ir_flag_prev1')
    WHEN 'draft' THEN feature IN ('draft_pick', 'draft_round', 'age_at_draft', 'is_undrafted')
    ELSE starts_with(feature, fit) END
WHERE season <= 2022
"""

FEATURE_GROUP_ABLATION = f"""
{_build_ridge_ctes(_FIT_PER_DROPPED_GROUP)},
errors AS (
    SELECT fit AS dropped_group, feature_count, avg(abs(predicted - actual)) AS mae FROM predictions GROUP BY ALL
)
SELECT *, mae - (SELECT mae FROM errors WHERE dropped_group = 'none') AS mae_delta FROM errors
"""

POSITION_MODELS = f"""
{_build_ridge_ctes("SELECT unnest(['all', position]) AS fit, season <= 2021 AS trains, * FROM cells WHERE season <= 2022")}
SELECT position, own.train_rows, count(*) AS validation_rows,
       avg(abs(own.predicted - own.actual)) AS position_mae, avg(abs(shared.predicted - shared.actual)) AS shared_mae
FROM predictions own JOIN predictions shared USING (player_id, position)
WHERE own.fit = position AND shared.fit = 'all'
GROUP BY position, own.train_rows
"""

_FIT_PER_DRAFT_STATUS = """
SELECT unnest(['all', is_undrafted::VARCHAR]) AS fit, season <= 2021 AS trains, cells.*
FROM cells JOIN model USING (player_id, season) WHERE season <= 2022
"""

UNDRAFTED_MODELS = f"""
{_build_ridge_ctes(_FIT_PER_DRAFT_STATUS)}
SELECT try_cast(own.fit AS INT) AS is_undrafted, own.train_rows, count(*) AS validation_rows,
       avg(abs(own.predicted - own.actual)) AS own_mae, avg(abs(shared.predicted - shared.actual)) AS shared_mae
FROM predictions own JOIN predictions shared USING (player_id)
WHERE own.fit != 'all' AND shared.fit = 'all'
GROUP BY own.fit, own.train_rows
"""

_FIT_PER_SEASON = """
SELECT fit, season < fit AS trains, cells.* FROM cells JOIN (SELECT DISTINCT season AS fit FROM model) ON season <= fit
"""

WALK_FORWARD_BACKTEST = f"""
{_build_ridge_ctes(_FIT_PER_SEASON)}
SELECT season, train_rows, count(*) AS scored_rows, avg(abs(predicted - actual)) AS ridge_mae,
       sqrt(avg((predicted - actual) ** 2)) AS ridge_rmse, avg(abs(ppr_pts_prev1 - actual)) AS baseline_mae
FROM predictions JOIN model USING (player_id, season) GROUP BY season, train_rows
"""

_PROSPECTS = f"""
SELECT player_id, name AS full_name, position, pick.season, NULL AS ppr_pts_next, NULL AS age_discount,
       (SELECT coalesce(sum(if(s.season = pick.season, 0.4, 0.6) * fantasy_points_ppr), 0) FROM ({SEASONAL_STATS}) s
        WHERE s.player_id = pick.player_id AND s.season - pick.season IN (0, 1)) AS dynasty_value,
       pick.pick AS draft_pick, round AS draft_round, age AS age_at_draft, tests.* EXCLUDE (player_id),
       linked.* EXCLUDE (player_id, name_key, draft_season, college_player_id, team, college_rush_atts),
       position = 'QB' AS pos_qb, position = 'RB' AS pos_rb, position = 'WR' AS pos_wr, position = 'TE' AS pos_te
FROM ({deduplicate_sql(ROSTERS, 'player_id')}) SEMI JOIN (FROM ({NAME_KEYS}) WHERE name_key != '') USING (row_id)
JOIN ({deduplicate_sql(DRAFT_PICKS, 'player_id')}) pick USING (player_id)
LEFT JOIN ({COMBINE_PROFILES}) tests USING (player_id)
LEFT JOIN ({COLLEGE_LINKS}) linked USING (player_id)
"""

DRAFT_CLASS_BOARD = f"""
{_build_ridge_ctes("SELECT 'all' AS fit, season <= 2023 AS trains, * FROM cells", _PROSPECTS)}
SELECT player_id, full_name, position, season AS draft_season, draft_pick, predicted AS predicted_points,
       row_number() OVER (ORDER BY predicted DESC, player_id) AS predicted_rank
FROM predictions JOIN model USING (player_id, season, position) WHERE season = 2025
"""
