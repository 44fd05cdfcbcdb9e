"""Transform long-format college stat records into one feature row per player and final year."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.numeric import zero_if_null, parse_number, round_half_even
from yardline.operators.joins import join_dimension
from yardline.operators.ranking import top_k
from yardline.sources.payloads import parse_arrays
from yardline.sources.schemas import COLLEGE_RECORD_SCHEMA

# Maps each category and stat type to the column it is summed into. Other types, such as averages, are ignored.
STAT_COLUMNS = {
    "receiving": {"YDS": "rec_yards", "TD": "rec_tds", "REC": "rec_atts"},
    "rushing": {"YDS": "rush_yards", "TD": "rush_tds", "CAR": "rush_atts"},
    "passing": {
        "YDS": "pass_yards",
        "TD": "pass_tds",
        "INT": "pass_ints",
        "ATT": "pass_atts",
        "COMPLETIONS": "pass_completions",
    },
}
STATS = [column for columns in STAT_COLUMNS.values() for column in columns.values()]

# The feed has no targets, so receptions are used as a proxy.
FEATURE_NAMES = {
    stat: "college_targets" if stat == "rec_atts" else f"college_{stat}"
    for stat in STATS
}

PLAYER_YEAR_TEAM = ["cfb_player_id", "college_season", "team"]
_LABELS = ["player_name", "conference"]

# A college career spans up to four years, and a touchdown is worth twenty yards of team output.
CAREER_YEARS = 4
YARDS_PER_TOUCHDOWN = 20


def parse_college_responses(college_payloads: DataFrame) -> DataFrame:
    """Parse the raw response payloads into arrays of college stat records."""
    return parse_arrays(college_payloads, COLLEGE_RECORD_SCHEMA)


def extract_stat_records(parsed_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per stat record, leaving values as strings."""
    return (
        parsed_responses.selectExpr(
            "payload_id", "college_season", "category", "explode_outer(body) AS record"
        )
        .filter("record IS NOT NULL")
        .selectExpr(
            "payload_id",
            "college_season",
            "category",
            "record.playerId AS cfb_player_id",
            "record.player AS player_name",
            "record.team",
            "record.conference",
            "record.statType AS stat_type",
            "record.stat",
        )
    )


def seasons(parsed_responses: DataFrame) -> DataFrame:
    """Build one wide row per college player, year and team, aggregating all categories together."""
    return fill_missing_labels(
        aggregate_player_seasons(
            pivot_stat_records(extract_stat_records(parsed_responses))
        )
    )


def pivot_stat_records(stat_records: DataFrame) -> DataFrame:
    """Pivot each recognized stat record to a wide row, with its value in one stat column and 0 in the others."""
    when_clauses = " ".join(
        f"WHEN category = '{category}' AND stat_type = '{stat_type}' THEN '{column}'"
        for category, columns in STAT_COLUMNS.items()
        for stat_type, column in columns.items()
    )
    stat_values = stat_records.withColumns(
        {
            "team": F.expr("coalesce(team, '')"),
            "measure": F.expr(f"CASE {when_clauses} END"),
            "amount": zero_if_null(parse_number(F.col("stat"))),
        }
    ).filter("cfb_player_id IS NOT NULL AND measure IS NOT NULL")
    stat_exprs = (f"IF(measure = '{stat}', amount, 0) AS {stat}" for stat in STATS)
    return stat_values.selectExpr(*PLAYER_YEAR_TEAM, *_LABELS, *stat_exprs)


def aggregate_player_seasons(wide_df: DataFrame) -> DataFrame:
    """Sum stats per player, year and team, keeping the minimum non-null name and conference.

    ``min`` on strings forces a sort aggregate, so a hash aggregate keyed on the labels reduces the rows first.
    """
    sum_exprs = [F.expr(f"sum({stat}) AS {stat}") for stat in STATS]
    partial_totals = wide_df.groupBy(*PLAYER_YEAR_TEAM, *_LABELS).agg(*sum_exprs)
    return partial_totals.groupBy(*PLAYER_YEAR_TEAM).agg(
        *(F.min(label).alias(label) for label in _LABELS), *sum_exprs
    )


def fill_missing_labels(wide_df: DataFrame) -> DataFrame:
    """Fill null names and conferences with empty strings. Apply last, or ``min`` would pick the empty string."""
    return wide_df.fillna("", _LABELS)


def features(college_seasons: DataFrame) -> DataFrame:
    """Derive draft class, years played and share of team output, treating every season as a final year.

    ``college_seasons`` is scanned several times, so pass a materialized DataFrame.
    """
    player_output = college_seasons.selectExpr(
        "*",
        f"rec_yards + rush_yards + {YARDS_PER_TOUCHDOWN} * (rec_tds + rush_tds) AS output",
    )
    team_year_key = ["college_season", "team"]
    team_totals = player_output.groupBy(*team_year_key).agg(
        F.sum("output").alias("team_output"), F.count("*").alias("count")
    )
    return (
        join_dimension(
            player_output,
            team_totals,
            team_year_key,
            ["cfb_player_id"],
            key_counts=team_totals,
        )
        .join(
            _count_years_played(college_seasons),
            ["cfb_player_id", "college_season"],
            "left",
        )
        .withColumn(
            "college_dominator_rate",
            round_half_even(F.try_divide("output", "team_output"), 4),
        )
        .selectExpr(
            "cfb_player_id",
            "player_name",
            "team",
            "conference",
            "college_season",
            "college_season + 1 AS draft_season",
            *(f"{stat} AS {feature}" for stat, feature in FEATURE_NAMES.items()),
            "college_years",
            "college_dominator_rate",
        )
    )


def _count_years_played(college_seasons: DataFrame) -> DataFrame:
    """Count the seasons played in the trailing ``CAREER_YEARS`` window for each player and year."""
    careers = college_seasons.groupBy("cfb_player_id").agg(
        F.collect_set("college_season").alias("years")
    )
    return careers.selectExpr("*", "explode(years) AS college_season").selectExpr(
        "cfb_player_id",
        "college_season",
        f"size(array_intersect(years, sequence(college_season - {CAREER_YEARS - 1}, college_season))) AS college_years",
    )


def get_required_college_years(draft_classes: Iterable[int]) -> set[int]:
    """Return the college years needed to compute features for the given draft classes."""
    return {
        draft_class - offset
        for draft_class in draft_classes
        for offset in range(1, CAREER_YEARS + 1)
    }


def get_top_receivers(college_features: DataFrame, count: int = 15) -> DataFrame:
    """Return the top college player-seasons by receiving yards."""
    output_columns = """cfb_player_id player_name team draft_season
        college_rec_yards college_rec_tds college_dominator_rate""".split()
    order_by = [F.desc("college_rec_yards"), "draft_season", "cfb_player_id", "team"]
    return top_k(
        college_features.select(*output_columns), order_by, count, "yards_rank"
    ).select("yards_rank", *output_columns)


def summarize_draft_classes(college_features: DataFrame) -> DataFrame:
    """Return the row count, distinct player count and mean years played for each draft class."""
    return college_features.groupBy("draft_season").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("cfb_player_id").alias("player_count"),
        F.avg("college_years").alias("mean_college_years"),
    )
