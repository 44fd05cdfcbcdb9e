"""End-to-end pipeline: ingest, validate, clean, build features, train and rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yardline.jobs.landing import ALL_SEASONS, LandingZone
from yardline.jobs.prepare import MODEL_TABLE, land_panel_sources, publish_tables
from yardline.jobs.train import train_and_rank
from yardline.models.split import SplitSeasons
from yardline.models.trainer import CANDIDATES
from yardline.plans.quality import check_sources
from yardline.session import run_concurrently
from yardline.sources.raw import get_distinct_seasons


def run_pipeline(
    landing: LandingZone,
    seasons: Sequence[int] | None = ALL_SEASONS,
    force: bool = False,
    split: SplitSeasons | None = SplitSeasons(),
    candidates: Sequence[str] = CANDIDATES,
) -> DataFrame:
    """Run each stage on the previous stage's stored output and return the full ranking.

    Safe to rerun after a failure: existing seasons and snapshots are skipped and named tables
    are overwritten. Source data quality checks are reported for the latest loaded season and
    draft class. Failed checks do not abort the run, but an incomplete model table does.
    """
    workspace = landing.workspace
    sources = land_panel_sources(landing, seasons, force)

    def get_max_season(source: str, column: str) -> int:
        return max(
            get_distinct_seasons(sources[source], column) if source in sources else [],
            default=0,
        )

    def write_quality_report() -> DataFrame:
        results = check_sources(
            sources,
            get_max_season("seasons", "season"),
            get_max_season("college_features", "draft_season"),
        )
        return workspace.write_report("source_rules", results)

    run_concurrently(
        workspace.spark,
        {
            "rules": write_quality_report,
            "tables": lambda: publish_tables(workspace, sources),
        },
    )
    return train_and_rank(workspace, MODEL_TABLE, split, candidates)
