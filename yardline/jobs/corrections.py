"""Upsert late-arriving and corrected weekly stat lines, keeping the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yardline.plans.weekly import PLAYER_WEEK, get_latest_stat_lines
from yardline.sources.merged import MergedTable
from yardline.sources.workspace import Workspace


def upsert_weekly_lines(workspace: Workspace, updates_df: DataFrame) -> DataFrame:
    """Upsert stat lines by player-week and return the updated table.

    An older version never overwrites a newer one, so the upsert is idempotent and batches can arrive out of order.
    """
    table = MergedTable(
        workspace.merged_folder("weekly_lines"),
        updates_df.schema,
        PLAYER_WEEK,
        get_latest_stat_lines,
        "season",
    )
    table.merge(updates_df)
    return table.read()
