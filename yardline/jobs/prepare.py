"""Cleaning and feature jobs: build the panel and model tables from landed sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from yardline.jobs.landing import ALL_SEASONS, LandingZone, Seasons
from yardline.plans import features, quality
from yardline.plans.panel import clean_panel
from yardline.plans.views import build_joinable_sources
from yardline.sources.workspace import Workspace

PANEL_TABLE = "nfl_stats"
MODEL_TABLE = "model_ready"
BASE_MODEL_TABLE = "model_ready_v1"


def land_panel_sources(
    landing: LandingZone,
    seasons: Seasons = ALL_SEASONS,
    force: bool = False,
    prospects: bool = True,
) -> dict[str, DataFrame]:
    """Land the sources concurrently and return them keyed by ``clean_panel`` parameter name."""
    loaders = {
        "seasons": lambda: landing.seasonal_stats(seasons, force),
        "rosters": lambda: landing.rosters(force),
        "platform_players": lambda: landing.platform_players(force),
        "snap_shares": lambda: landing.snap_shares(seasons, force),
    }
    if prospects:
        loaders |= {
            "draft_picks": lambda: landing.draft_picks(seasons, force),
            "combine_results": lambda: landing.combine_results(seasons, force),
            "injury_seasons": lambda: landing.injury_seasons(seasons, force),
            "college_features": lambda: landing.college_features(seasons, force),
        }
    return build_joinable_sources(landing.raw, loaders)


def publish_tables(
    workspace: Workspace, sources: Mapping[str, DataFrame], name: str = MODEL_TABLE
) -> DataFrame:
    """Overwrite the panel table, then overwrite and return the model table ``name``."""
    return publish_model_table(
        workspace,
        features.model_table(publish_panel(workspace, clean_panel(**sources))),
        name,
    )


def publish_panel(workspace: Workspace, panel: DataFrame) -> DataFrame:
    """Overwrite the panel table and return the stored rows."""
    return workspace.tables.write(panel, PANEL_TABLE)


def publish_model_table(
    workspace: Workspace, model_table: DataFrame, name: str = MODEL_TABLE
) -> DataFrame:
    """Overwrite a model table. If any row is missing its label or age, raise and keep the existing table.

    Rows are written once and validated in place. The ``<name>_rules`` report includes row and rookie
    counts. Each file is sorted by season so that reads of one split can skip the other seasons.
    """

    def validate(df: DataFrame) -> None:
        report = workspace.write_report(f"{name}_rules", quality.check_model_table(df))
        results = {result.rule: result for result in report.collect()}
        required = [results[rule.name] for rule in quality.COMPLETENESS_RULES]
        failures = [
            f"{result.violations} rows break {result.rule}"
            for result in required
            if not result.passed
        ]
        if failures:
            raise ValueError(
                f"Table {name} is not fit for training: {', '.join(failures)}."
            )

    sorted_df = (
        model_table.sortWithinPartitions("season")
        if "season" in model_table.columns
        else model_table
    )
    return workspace.tables.write(sorted_df, name, check=validate)
