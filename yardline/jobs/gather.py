"""Ingestion jobs: land sources, publish them as named tables and report their coverage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from yardline.football import DEFAULT_SEASONS
from yardline.jobs.landing import LandingZone
from yardline.operators.columns import union_with_source
from yardline.plans.audits import compute_table_coverage
from yardline.session import log, run_concurrently
from yardline.sources.workspace import Workspace

# Season totals have a longer history than game-level data; prospect data has a shorter one.
TOTALS_SEASONS = range(2006, 2025)
PROSPECT_SEASONS = range(2016, 2025)


@dataclass(frozen=True)
class _Source:
    table: str
    land: Callable[[], DataFrame]
    id_column: str = "player_id"
    season_column: str | None = "season"
    publish_empty: bool = True


def ingest_base_sources(
    landing: LandingZone,
    seasons: Sequence[int] | None = DEFAULT_SEASONS,
    totals_seasons: Sequence[int] | None = TOTALS_SEASONS,
    force: bool = False,
) -> DataFrame:
    """Publish season totals, weekly stats, rosters, platform players and snap shares."""
    sources = [
        _Source(
            "nfl_seasonal_raw", lambda: landing.seasonal_stats(totals_seasons, force)
        ),
        _Source("nfl_weekly_raw", lambda: landing.weekly_stats(seasons, force)),
        _Source("nfl_rosters", lambda: landing.rosters(force), season_column=None),
        _Source(
            "sleeper_players",
            lambda: landing.platform_players(force),
            "sleeper_id",
            season_column=None,
        ),
        _Source("snap_counts", lambda: landing.snap_shares(seasons, force)),
    ]
    return _ingest_sources(landing.workspace, sources)


def ingest_prospect_sources(
    landing: LandingZone,
    seasons: Sequence[int] | None = PROSPECT_SEASONS,
    force: bool = False,
) -> DataFrame:
    """Publish draft picks, combine results, injuries and college production.

    An empty college result indicates failed responses, so the existing table is not overwritten.
    """
    sources = [
        _Source("draft_picks", lambda: landing.draft_picks(seasons, force)),
        _Source(
            "combine_data", lambda: landing.combine_results(seasons, force), "pfr_id"
        ),
        _Source("injuries", lambda: landing.injury_seasons(seasons, force)),
        _Source(
            "college_stats",
            lambda: landing.college_features(seasons, force),
            "cfb_player_id",
            "draft_season",
            publish_empty=False,
        ),
    ]
    return _ingest_sources(landing.workspace, sources)


def _ingest_sources(workspace: Workspace, sources: Sequence[_Source]) -> DataFrame:
    reports = run_concurrently(
        workspace.spark,
        {
            source.table: partial(_publish_source, workspace, source)
            for source in sources
        },
    )
    return union_with_source(reports, "table_name")


def _publish_source(workspace: Workspace, source: _Source) -> DataFrame:
    df = source.land()
    if source.publish_empty or not df.isEmpty():
        df = workspace.tables.write(df, source.table)
    else:
        log.warning("There are no rows for %s, so it is not published.", source.table)
    return compute_table_coverage(df, source.id_column, source.season_column)
