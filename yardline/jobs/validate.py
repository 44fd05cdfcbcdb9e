"""Validation job: run data quality rules on raw tables, including those too malformed to land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yardline.plans import quality
from yardline.plans.views import SourceViews

BASE_SOURCES = ("seasons", "weekly_lines", "snap_shares", "rosters", "platform_players")


def validate_sources(
    spark: SparkSession,
    raw_folder: str,
    source_names: Sequence[str],
    season: int = quality.CHECKED_SEASON,
    draft_class: int = quality.CHECKED_DRAFT_CLASS,
) -> DataFrame:
    """Run all rules for the given sources. Missing required raw columns log a warning and are read as null."""
    views = SourceViews(spark, raw_folder, required=quality.REQUIRED_RAW_COLUMNS)
    sources = views.sources(
        *(name for name in source_names if name != "college_features")
    )
    if "college_features" in source_names:
        sources["college_features"] = views.college_classes([draft_class])
    return quality.check_sources(sources, season, draft_class)
