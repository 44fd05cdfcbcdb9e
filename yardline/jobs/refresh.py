"""Yearly refresh job: land new data, rebuild the named tables and report label changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yardline.football import PLAYER_SEASON_KEY
from yardline.jobs.landing import ALL_SEASONS, LandingZone, Seasons
from yardline.jobs.prepare import MODEL_TABLE, land_panel_sources, publish_tables
from yardline.plans.features import LABEL

# Labels within this absolute tolerance are considered unchanged.
LABEL_TOLERANCE = 1e-6


def refresh_tables(landing: LandingZone, seasons: Seasons = ALL_SEASONS) -> DataFrame:
    """Refresh the panel and model tables and write the ``label_changes`` report.

    Stored seasons and snapshots are not reloaded. Both tables are fully rebuilt because a new season
    affects the labels of earlier ones. Each model row is marked ``added``, ``relabelled`` or ``same``.
    """
    workspace = landing.workspace
    old_df = (
        workspace.tables.read(MODEL_TABLE)
        if workspace.tables.exists(MODEL_TABLE)
        else None
    )
    new_df = publish_tables(workspace, land_panel_sources(landing, seasons))
    old_labels = (new_df.limit(0) if old_df is None else old_df).selectExpr(
        *PLAYER_SEASON_KEY, f"{LABEL} AS previous"
    )
    change_expr = f"""CASE
        WHEN previous IS NULL THEN 'added'
        WHEN abs({LABEL} - previous) > {LABEL_TOLERANCE} THEN 'relabelled'
        ELSE 'same'
    END AS change"""
    joined_df = new_df.join(old_labels, PLAYER_SEASON_KEY, "left")
    return workspace.write_report(
        "label_changes",
        joined_df.selectExpr(
            *PLAYER_SEASON_KEY, f"previous AS previous_{LABEL}", LABEL, change_expr
        ),
    )
