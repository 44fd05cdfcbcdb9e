"""Player rankings and evaluation reports built from model predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.functions.aggregates import regression_metrics
from yardline.operators.columns import get_available_columns
from yardline.operators.profile import group_correlation
from yardline.operators.ranking import top_k, top_k_per_group, with_rank
from yardline.plans.features import IDENTITY_COLUMNS, LABEL

ACTUAL = f"actual_{LABEL}"
PREDICTED = f"predicted_{LABEL}"

_DISPLAY_COLUMNS = (*IDENTITY_COLUMNS, "is_rookie")


def _ranking_order() -> list[Column | str]:
    return [F.desc(PREDICTED), "player_id"]


def compute_prediction_errors(scored_df: DataFrame) -> DataFrame:
    """Return each labelled player's actual value, predicted value and error (predicted minus actual)."""
    display_columns = get_available_columns(scored_df, _DISPLAY_COLUMNS)
    return scored_df.selectExpr(
        *display_columns,
        f"{LABEL} AS {ACTUAL}",
        PREDICTED,
        f"{PREDICTED} - {LABEL} AS error",
    )


def rank_players(predictions: DataFrame) -> DataFrame:
    """Add a ``predicted_rank`` column that ranks all rows by descending predicted value."""
    return with_rank(predictions, _ranking_order(), "predicted_rank")


def build_draft_board(scored_df: DataFrame) -> DataFrame:
    """Rank unlabelled players by predicted value."""
    return rank_players(
        scored_df.select(*get_available_columns(scored_df, _DISPLAY_COLUMNS), PREDICTED)
    )


def get_top_per_position(rankings: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` players per position, preserving their overall rank."""
    return top_k_per_group(
        rankings, ["position"], ["predicted_rank"], count, "position_rank"
    )


def get_top_rookies(rankings: DataFrame, count: int = 15) -> DataFrame:
    """Return the top ``count`` rookies, preserving their overall rank."""
    return top_k(
        rankings.filter("is_rookie = 1"), ["predicted_rank"], count, "rookie_rank"
    )


def get_largest_errors(rankings: DataFrame, count: int = 15) -> DataFrame:
    """Return the ``count`` players with the largest absolute prediction error."""
    errors = rankings.withColumn("abs_error", F.abs("error"))
    return top_k(errors, [F.desc("abs_error"), "predicted_rank"], count, "error_rank")


def compute_cohort_metrics(predictions: DataFrame) -> DataFrame:
    """Compute regression metrics for rookies, veterans and all players, omitting empty cohorts."""
    is_rookie_expr = "is_rookie" if "is_rookie" in predictions.columns else "NULL"
    cohort_expr = (
        f"CASE {is_rookie_expr} WHEN 1 THEN 'rookies' WHEN 0 THEN 'veterans' END"
    )
    cohorts = predictions.selectExpr(
        ACTUAL, PREDICTED, f"explode(array({cohort_expr}, 'all')) AS cohort"
    ).dropna()
    return cohorts.groupBy("cohort").agg(
        *regression_metrics(F.col(ACTUAL), F.col(PREDICTED))
    )


def evaluate_by_position(predictions: DataFrame) -> DataFrame:
    """Compute the correlation between actual and predicted values per position."""
    return group_correlation(
        predictions, ["position"], ACTUAL, PREDICTED
    ).withColumnRenamed("pair_count", "row_count")


def compute_market_rank_gaps(scored_df: DataFrame) -> DataFrame:
    """Compare model and market ranks for players with both. A positive gap means the market undervalues the player."""
    display_columns = ["player_id", "full_name", "position", PREDICTED, "search_rank"]
    market_players = scored_df.filter("search_rank IS NOT NULL").select(
        *display_columns
    )
    rankings = with_rank(
        with_rank(market_players, _ranking_order(), "model_rank"),
        ["search_rank", "player_id"],
        "market_rank",
    )
    return rankings.selectExpr("*", "market_rank - model_rank AS rank_gap")
