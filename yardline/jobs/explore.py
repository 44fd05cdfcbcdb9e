"""Exploration job: build the panel once and write the report table for each chart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators import profile
from yardline.operators.columns import union_with_source
from yardline.plans import exploration
from yardline.plans.panel import exploration_panel
from yardline.session import run_concurrently
from yardline.sources.workspace import Workspace

PANEL_REPORT = "build_exploration_panel"
CHART_REPORTS = {
    "describe_panel": profile.describe,
    "points_histogram": exploration.compute_points_histogram,
    "age_curves": exploration.compute_age_curves,
    "rb_age_cliff": exploration.compute_position_age_curve,
    "year_over_year_consistency": exploration.compute_year_over_year_correlation,
    "wr_correlation_matrix": exploration.compute_receiver_correlations,
    "target_share_signal": exploration.compute_target_share_correlation,
    "top_scorers": exploration.get_top_scorers,
}
# Panel profiling reports, which are also written but not used by any chart.
SHAPE_REPORTS = {
    "panel_counts": exploration.count_panel_rows,
    "emptiest_columns": exploration.get_top_null_columns,
}


def write_exploration_reports(
    seasons: DataFrame, rosters: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write all reports and return the chart and panel row counts with the panel's non-null position rate."""
    panel = workspace.write_report(PANEL_REPORT, exploration_panel(seasons, rosters))
    report_builders = CHART_REPORTS | SHAPE_REPORTS

    def write_report(name: str) -> DataFrame:
        return workspace.write_report(name, report_builders[name](panel))

    written = run_concurrently(
        workspace.spark, {name: partial(write_report, name) for name in report_builders}
    )
    reports = {name: written[name] for name in CHART_REPORTS} | {PANEL_REPORT: panel}
    row_counts = {
        name: report.selectExpr("count(*) AS row_count")
        for name, report in reports.items()
    }
    position_coverage = panel.select(
        F.try_divide(F.count("position"), F.count("*"))
    ).scalar()
    return union_with_source(row_counts, "report").withColumn(
        "position_coverage", position_coverage
    )
