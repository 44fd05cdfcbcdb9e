"""Extract player status, market demand and free-form statistics from fantasy platform data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.football import SKILL_POSITIONS
from yardline.functions.numeric import JSON_NUMBER_PATTERN, parse_number
from yardline.functions.text import contains_any, join_list
from yardline.operators.dedup import first_per_key, last_per_key
from yardline.sources.schemas import PLATFORM_RECORD_SCHEMA


def parse_player_records(pages: DataFrame) -> DataFrame:
    """Extract skill-position records from parsed pages, keeping each page's ``payload_id`` and ``fetched_at``.

    Records are parsed individually, so a type mismatch nulls only that field rather than the whole page.
    """
    entries = pages.select(
        F.explode_outer("body").alias("sleeper_id", "record"),
        "payload_id",
        "fetched_at",
    )
    fields = F.inline(F.array(F.from_json("record", PLATFORM_RECORD_SCHEMA)))
    records = entries.select("sleeper_id", fields, "payload_id", "fetched_at")
    positions = F.col("fantasy_positions")
    return records.filter(contains_any(positions, SKILL_POSITIONS)).withColumn(
        "fantasy_positions", join_list(positions)
    )


def extract_unique_players(pages: DataFrame) -> DataFrame:
    """Return the first record for each platform player in the parsed pages, ordered by ``payload_id``."""
    return first_per_key(
        parse_player_records(pages).drop("fetched_at"), ["sleeper_id"], ["payload_id"]
    ).drop("payload_id")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each player."""
    return last_per_key(records, ["sleeper_id"], ["fetched_at", "payload_id"])


def market_ranks(platform_players: DataFrame, season: int) -> DataFrame:
    """Return players ordered by search rank, a proxy for average draft position.

    The platform keeps no history, so ``season`` only labels the current snapshot.
    """
    ranked_players = platform_players.filter("search_rank IS NOT NULL")
    return ranked_players.select(
        "sleeper_id",
        "full_name",
        "position",
        "search_rank",
        F.lit(season).alias("season"),
    ).orderBy("season", "search_rank", "sleeper_id")


def extract_stat_values(responses: DataFrame) -> DataFrame:
    """Explode each parsed response into one row per statistic. Non-numeric values become null."""
    entries = responses.select(
        "payload_id",
        "player_id",
        "season",
        F.explode_outer("body").alias("stat", "stat_value"),
    )
    return entries.filter("stat IS NOT NULL").withColumn(
        "stat_value", parse_number(F.col("stat_value"), JSON_NUMBER_PATTERN)
    )
