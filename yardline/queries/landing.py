"""Queries that ingest sources into the landing zone and validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.football import DEFAULT_SEASONS
from yardline.jobs import gather
from yardline.jobs.landing import ALL_SEASONS, LandingZone, SeasonsThrough
from yardline.jobs.refresh import refresh_tables
from yardline.jobs.validate import BASE_SOURCES, validate_sources
from yardline.operators.columns import union_with_source
from yardline.operators.profile import column_totals
from yardline.plans import audits, college
from yardline.plans.views import PROSPECT_SOURCES, SourceViews
from yardline.sources.payloads import parse_objects, get_rejected_payloads
from yardline.sources.raw import RawTables
from yardline.sources.workspace import Workspace

MARKET_SEASON = 2023


def _create_landing(spark: SparkSession, data_dir: str) -> LandingZone:
    return LandingZone(RawTables(spark, data_dir), Workspace.fresh(spark))


def load_seasonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest regular-season totals for all seasons and return the stored table."""
    return _create_landing(spark, data_dir).seasonal_stats(ALL_SEASONS)


def load_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest regular-season weekly stat lines for all seasons and return the stored table."""
    return _create_landing(spark, data_dir).weekly_stats(ALL_SEASONS)


def load_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest skill-position players and return the stored snapshot."""
    return _create_landing(spark, data_dir).rosters()


def load_snap_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest mean offensive snap share per player and season and return the stored table."""
    return _create_landing(spark, data_dir).snap_shares(ALL_SEASONS)


def load_draft_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all draft picks, keyed by the canonical player ID, and return the stored table."""
    return _create_landing(spark, data_dir).draft_picks(ALL_SEASONS)


def load_combine_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all scouting combine results and return the stored table."""
    return _create_landing(spark, data_dir).combine_results(ALL_SEASONS)


def load_injury_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest games missed and the long-absence flag per player and season and return the stored table."""
    return _create_landing(spark, data_dir).injury_seasons(ALL_SEASONS)


def load_platform_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fantasy platform's skill-position players and return the stored snapshot."""
    return _create_landing(spark, data_dir).platform_players()


def load_market_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the platform's search ranks as a proxy for one season's average draft position (ADP)."""
    return _create_landing(spark, data_dir).market_ranks(MARKET_SEASON)


def load_stat_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the platform's semi-structured statistics in long format."""
    return _create_landing(spark, data_dir).platform_stats()


def load_college_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stat records from the valid college payloads."""
    return _create_landing(spark, data_dir).college_records()


def load_college_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest college stats in wide format, one row per player, year and team, and return the stored table."""
    return _create_landing(spark, data_dir).college_seasons()


def build_college_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final-year production, years played and share of team production for every draft class."""
    return _create_landing(spark, data_dir).college_features()


def gather_base_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the base source ingestion job and return a coverage summary of its five tables."""
    return gather.ingest_base_sources(_create_landing(spark, data_dir))


def gather_prospect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prospect source ingestion job and return a coverage summary of its four tables."""
    return gather.ingest_prospect_sources(_create_landing(spark, data_dir))


def validate_base_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on statistics, rosters, snap shares and platform players."""
    return validate_sources(spark, data_dir, BASE_SOURCES)


def validate_prospect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on draft, combine, injury and college data."""
    return validate_sources(spark, data_dir, PROSPECT_SOURCES)


def add_new_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables through the previous season, refresh them with all seasons, and report new or changed labels."""
    landing_zone = _create_landing(spark, data_dir)
    refresh_tables(landing_zone, SeasonsThrough(DEFAULT_SEASONS[-1]))
    return refresh_tables(landing_zone)


def source_sanity_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and range of selected columns as a post-ingestion sanity check."""
    views = SourceViews(spark, data_dir)
    profiles = {
        "load_seasonal_stats": column_totals(
            views.seasons, ["fantasy_points_ppr", "target_share", "air_yards_share"]
        ),
        "load_snap_shares": column_totals(views.snap_shares, ["avg_snap_pct"]),
        "load_combine_results": column_totals(
            views.combine_results, ["forty", "vertical", "bench"]
        ),
        "load_injury_seasons": column_totals(
            views.injury_seasons, ["games_missed", "ir_flag"]
        ),
        "load_draft_picks": column_totals(views.draft_picks, ["cfb_player_id"]),
    }
    return union_with_source(profiles, "source").drop("total")


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads with no usable data from all three JSON feeds, so their requests can be retried."""
    raw_tables = RawTables(spark, data_dir)
    parsed_by_source = {
        "player_payloads": parse_objects(raw_tables["player_payloads"]),
        "stats_payloads": parse_objects(raw_tables["stats_payloads"]),
        "college_payloads": college.parse_college_responses(
            raw_tables["college_payloads"]
        ).withColumnRenamed("college_season", "season"),
    }
    rejected_df = union_with_source(
        {
            source: get_rejected_payloads(payloads)
            for source, payloads in parsed_by_source.items()
        },
        "source",
    )
    return rejected_df.select(
        "source", "payload_id", "season", "category", "http_status", "problem"
    )


def snap_crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snap reports per season that match no player or multiple players in the ID crosswalk."""
    raw_tables = RawTables(spark, data_dir)
    return audits.audit_snap_crosswalk(
        raw_tables["snap_reports"], raw_tables["player_ids"]
    )


def approx_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct player counts for each large feed, per season and overall."""
    raw_tables = RawTables(spark, data_dir)
    id_columns = {
        "weekly_stats": "player_id",
        "snap_reports": "pfr_player_id",
        "injury_reports": "gsis_id",
    }
    return audits.approximate_player_counts(
        {
            table: raw_tables[table].selectExpr(f"{column} AS id", "season")
            for table, column in id_columns.items()
        }
    )
