"""Exploratory queries on fantasy points: distributions, age curves and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.jobs.explore import write_exploration_reports
from yardline.operators import profile
from yardline.plans import exploration
from yardline.plans.views import SourceViews
from yardline.session import materialize
from yardline.sources.workspace import Workspace


def build_exploration_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season totals with player name, position and age, without a minimum games filter."""
    return SourceViews(spark, data_dir).exploration_panel


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the row count of each report written."""
    views = SourceViews(spark, data_dir)
    return write_exploration_reports(
        views.seasons, views.rosters, Workspace.fresh(spark)
    )


def exploration_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exploration panel's rows per season and per position."""
    return exploration.count_panel_rows(build_exploration_panel(spark, data_dir))


def describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    panel = build_exploration_panel(spark, data_dir)
    return profile.describe(
        materialize(panel.select(*profile.get_numeric_columns(panel)))
    )


def points_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram and the median of season points per position."""
    return exploration.compute_points_histogram(
        build_exploration_panel(spark, data_dir)
    )


def age_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median season points per position and age."""
    return exploration.compute_age_curves(build_exploration_panel(spark, data_dir))


def rb_age_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median running back points for each age with at least five player-seasons."""
    return exploration.compute_position_age_curve(
        build_exploration_panel(spark, data_dir)
    )


def year_over_year_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between current-season and next-season points per position."""
    return exploration.compute_year_over_year_correlation(
        build_exploration_panel(spark, data_dir)
    )


def wr_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of wide receiver production, usage, age and next-season points."""
    return exploration.compute_receiver_correlations(
        build_exploration_panel(spark, data_dir)
    )


def target_share_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between target share and next-season points for wide receivers and tight ends."""
    return exploration.compute_target_share_correlation(
        build_exploration_panel(spark, data_dir)
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 scorers of 2023."""
    return exploration.get_top_scorers(build_exploration_panel(spark, data_dir))
