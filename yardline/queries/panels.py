"""Queries for the player-season panel, its features and labels, and their data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.football import PLAYER_SEASON_KEY
from yardline.jobs.prepare import BASE_MODEL_TABLE, publish_model_table, publish_panel
from yardline.operators import profile
from yardline.operators.columns import union_with_source
from yardline.plans import features, panel, quality
from yardline.plans.features import FEATURE_GROUPS, FEATURES, LABEL
from yardline.plans.views import SourceViews
from yardline.session import materialize
from yardline.sources.workspace import Workspace

# Columns whose non-null rate indicates each source's join coverage in the panel.
JOIN_INDICATOR_COLUMNS = """
    position status avg_snap_pct draft_pick draft_round age_at_draft is_undrafted
    combine_forty combine_weight combine_vertical games_missed ir_flag college_rec_yards college_dominator_rate
""".split()

# Label and pre-draft feature columns, whose totals help detect incorrect joins.
SUMMARY_COLUMNS = """
    dynasty_value age_discount combine_forty combine_weight combine_height combine_vertical combine_bench
    college_rec_yards college_rec_tds college_targets college_rush_yards college_rush_tds
""".split()


def build_base_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel of season totals, rosters, platform status and snap shares."""
    return publish_panel(
        Workspace.fresh(spark), SourceViews(spark, data_dir).base_panel
    )


def build_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel enriched with draft, combine, injury and college data."""
    return publish_panel(
        Workspace.fresh(spark), SourceViews(spark, data_dir).clean_panel
    )


def build_base_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled model table built from the base panel, with 24 features."""
    return publish_model_table(
        Workspace.fresh(spark),
        SourceViews(spark, data_dir).base_model_table,
        BASE_MODEL_TABLE,
    )


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled model table with all 44 features."""
    return publish_model_table(
        Workspace.fresh(spark), SourceViews(spark, data_dir).model_table
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rookie flag, lagged points and injury history for each qualifying player-season."""
    views = SourceViews(spark, data_dir)
    seasons_df = panel.with_injuries(
        panel.filter_qualifying_seasons(views.seasons), views.injury_seasons
    )
    history_df = features.with_history(
        panel.with_draft_capital(seasons_df, views.draft_picks)
    )
    lag_columns = [
        "ppr_pts_prev1",
        "ppr_pts_prev2",
        "games_missed_prev1",
        "ir_flag_prev1",
    ]
    return history_df.select(
        *PLAYER_SEASON_KEY, "is_rookie", *lag_columns, "career_games_missed_rate"
    )


def future_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each qualifying season with the age-discounted points from the player's next two seasons."""
    lead_columns = ["ppr_pts_next", "games_next", "ppr_pts_next2", "games_next2"]
    labelled_df = features.with_labels(SourceViews(spark, data_dir).roster_panel)
    return labelled_df.select(
        *PLAYER_SEASON_KEY,
        *lead_columns,
        "age_at_season",
        "age_discount",
        "has_next_season",
        LABEL,
    )


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-game rates and position flags for each player-season."""
    usage_df = features.with_usage(SourceViews(spark, data_dir).exploration_panel)
    return usage_df.select(
        *PLAYER_SEASON_KEY,
        "td_rate",
        *features.PER_GAME_RATES.values(),
        *FEATURE_GROUPS["position"],
    )


def multi_year_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build longer-horizon labels from points over the next two and three calendar seasons."""
    return features.build_multi_year_targets(SourceViews(spark, data_dir).seasons)


def panel_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clean panel's columns by null rate."""
    return profile.null_profile(SourceViews(spark, data_dir).clean_panel)


def panel_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source join coverage and missing columns for the base and full panels."""
    views = SourceViews(spark, data_dir)
    panels = {"base": views.base_panel, "full": views.clean_panel}
    coverage_df = union_with_source(
        {
            name: profile.compute_column_coverage(df, JOIN_INDICATOR_COLUMNS)
            for name, df in panels.items()
        },
        "panel",
    )
    return coverage_df.select(
        "panel", "column_name", "present", "filled_count", "filled_share"
    )


def model_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model table rows by season, by position and by rookie flag."""
    return profile.value_counts(
        SourceViews(spark, data_dir).model_rows, ["season", "position", "is_rookie"]
    )


def model_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean and range of the label and pre-draft features."""
    return profile.column_totals(
        SourceViews(spark, data_dir).model_table, SUMMARY_COLUMNS
    ).drop("row_count", "filled_share")


def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the availability and null rate of all 44 features in each model table."""
    views = SourceViews(spark, data_dir)
    tables = {"v1": views.base_model_table, "v2": views.model_table}
    coverage_df = union_with_source(
        {
            run: profile.compute_column_coverage(df, FEATURES)
            for run, df in tables.items()
        },
        "run",
    )
    return coverage_df.selectExpr(
        "run", "column_name AS feature", "present AS available", "null_share"
    )


def validate_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that labels and ages are non-null and that rookies have no prior-season points."""
    model_df = materialize(
        SourceViews(spark, data_dir).model_rows.select(*quality.MODEL_COLUMNS)
    )
    Workspace.fresh(spark).write_report(
        "rookie_prior_points", quality.count_rookie_prior_points(model_df)
    )
    return quality.check_model_table(model_df)


def rookie_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rookies in the model table to spot-check the draft and college joins."""
    return quality.preview_rookies(SourceViews(spark, data_dir).model_table)


def rookie_prior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct prior-season points of rookies; a nonzero value indicates an incorrect draft year."""
    return quality.count_rookie_prior_points(SourceViews(spark, data_dir).model_rows)


def next_points_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 25-bin histogram of next-season points per position for labelled rows."""
    return profile.histogram(
        features.model_table(SourceViews(spark, data_dir).roster_panel),
        "position",
        "ppr_pts_next",
        25,
    )
