"""Training, evaluation and scoring jobs built on the published model tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.jobs.prepare import BASE_MODEL_TABLE, MODEL_TABLE
from yardline.models.selection import (
    ModelSelectionResult,
    compare_importances,
    compare_leaderboards,
    select_best_model,
)
from yardline.models.split import SplitSeasons, split_by_season
from yardline.models.trainer import CANDIDATES, Trainer
from yardline.plans import features, rankings
from yardline.session import run_concurrently, create_small_df
from yardline.sources.workspace import Workspace

# Training table and number of top features to report for each model iteration.
ITERATION_TABLES = {"v1": BASE_MODEL_TABLE, "v2": MODEL_TABLE}
_TOP_FEATURES = {"v1": 10, "v2": 20}

# Reports derived from the best model's ranking.
RANKING_REPORTS = {
    "position_rankings": rankings.get_top_per_position,
    "rookie_rankings": rankings.get_top_rookies,
    "largest_errors": rankings.get_largest_errors,
    "position_fit": rankings.evaluate_by_position,
    "cohort_metrics": rankings.compute_cohort_metrics,
}

_SUMMARY_SCHEMA = """run STRING, row_count BIGINT, rookie_count BIGINT, feature_count INT, best_model STRING,
    best_mae DOUBLE, top_features ARRAY<STRING>, mae_delta DOUBLE, verdict STRING"""


def create_trainer(
    workspace: Workspace, table: str, seasons: SplitSeasons | None = SplitSeasons()
) -> Trainer:
    """Create a trainer that reads a model table in place, and write row counts to ``<table>_split_sizes``."""
    split = split_by_season(
        workspace.tables.read(table), seasons=seasons, is_stored=True
    )
    workspace.write_report(f"{table}_split_sizes", split.size_report())
    return Trainer(split)


def train(
    workspace: Workspace,
    table: str = MODEL_TABLE,
    seasons: SplitSeasons | None = SplitSeasons(),
    candidates: Sequence[str] = CANDIDATES,
) -> ModelSelectionResult:
    """Fit and compare the candidate models, and write their metrics to the ``<table>_leaderboard`` table."""
    result = select_best_model(create_trainer(workspace, table, seasons), candidates)
    workspace.tables.write(result.leaderboard, f"{table}_leaderboard")
    return result


def train_and_rank(
    workspace: Workspace,
    table: str = MODEL_TABLE,
    seasons: SplitSeasons | None = SplitSeasons(),
    candidates: Sequence[str] = CANDIDATES,
) -> DataFrame:
    """Rank the test season's players with the best model and write the ``<table>_ranking`` table.

    Each of the ``RANKING_REPORTS`` is built from that table and written as ``<table>_<name>``.
    """
    result = train(workspace, table, seasons, candidates)
    ranking = rankings.rank_players(result.test_outcomes).withColumn(
        "best_model", F.lit(result.winner)
    )
    stored_ranking = workspace.tables.write(ranking, f"{table}_ranking")

    def write_report(name: str) -> DataFrame:
        return workspace.write_report(
            f"{table}_{name}", RANKING_REPORTS[name](stored_ranking)
        )

    run_concurrently(
        workspace.spark, {name: partial(write_report, name) for name in RANKING_REPORTS}
    )
    return stored_ranking


def build_annotated_ranking(
    workspace: Workspace, table: str = MODEL_TABLE
) -> DataFrame:
    """Enrich the stored ranking by broadcast-joining its reports, which have only a few dozen rows each."""
    ranking = workspace.tables.read(f"{table}_ranking")
    positions, rookies, errors, position_fit, cohorts = (
        workspace.read_report(f"{table}_{name}") for name in RANKING_REPORTS
    )
    lookup_dfs = [
        positions.select("player_id", "position_rank"),
        rookies.select("player_id", "rookie_rank"),
        errors.select("player_id", "error_rank"),
        position_fit.selectExpr("position", "correlation AS position_correlation"),
        cohorts.filter("cohort != 'all'").selectExpr(
            "int(cohort = 'rookies') AS is_rookie",
            *(f"{name} AS cohort_{name}" for name in ("mae", "rmse", "r2")),
        ),
    ]
    for lookup_df in lookup_dfs:
        join_key, *value_columns = lookup_df.columns
        ranking = ranking.join(F.broadcast(lookup_df), join_key, "left").select(
            *ranking.columns, *value_columns
        )
    return ranking.withColumn(
        "overall_mae", cohorts.filter("cohort = 'all'").select("mae").scalar()
    )


def train_iterations(
    workspace: Workspace,
    seasons: SplitSeasons | None = SplitSeasons(),
    candidates: Sequence[str] = CANDIDATES,
) -> dict[str, ModelSelectionResult]:
    """Run the same model selection on the base and full model tables concurrently."""
    tasks = {
        run: partial(train, workspace, table, seasons, candidates)
        for run, table in ITERATION_TABLES.items()
    }
    return run_concurrently(workspace.spark, tasks)


def compare_iterations(workspace: Workspace) -> DataFrame:
    """Compare the stored leaderboards of both iterations by model."""
    return compare_leaderboards(
        *(
            workspace.tables.read(f"{table}_leaderboard")
            for table in ITERATION_TABLES.values()
        )
    )


def compare_iteration_importances(
    workspace: Workspace, seasons: SplitSeasons | None = SplitSeasons()
) -> DataFrame:
    """Fit a random forest on each model table and compare their feature importances."""

    def compute_importances(table: str) -> DataFrame:
        trainer = create_trainer(workspace, table, seasons)
        return trainer.importances(trainer.forest())

    tasks = {
        run: partial(compute_importances, table)
        for run, table in ITERATION_TABLES.items()
    }
    return compare_importances(*run_concurrently(workspace.spark, tasks).values())


def summarize_iterations(
    workspace: Workspace, results: Mapping[str, ModelSelectionResult]
) -> DataFrame:
    """Summarize each iteration's data size, best model, top features and MAE change from the previous one."""
    rows, previous_mae = [], None
    for run, result in results.items():
        counts = (
            workspace.tables.read(ITERATION_TABLES[run])
            .selectExpr("count(*)", "count_if(is_rookie = 1)")
            .first()
        )
        top_rows = result.importances.orderBy("importance_rank").take(
            _TOP_FEATURES[run]
        )
        mae_delta = None if previous_mae is None else result.winning_mae - previous_mae
        verdict = (
            None if mae_delta is None else "IMPROVED" if mae_delta < 0 else "DEGRADED"
        )
        feature_count = len(result.trainer.split.features)
        top_features = [row.feature for row in top_rows]
        rows.append(
            (
                run,
                *counts,
                feature_count,
                result.winner,
                result.winning_mae,
                top_features,
                mae_delta,
                verdict,
            )
        )
        previous_mae = result.winning_mae
    return create_small_df(workspace.spark, rows, _SUMMARY_SCHEMA)


def score_latest_season(
    workspace: Workspace,
    panel: DataFrame,
    seasons: SplitSeasons | None = SplitSeasons(),
) -> DataFrame:
    """Fit the ridge model on a stored panel, save it, then reload it to score the latest season."""
    path = workspace.model_path("ridge")
    Trainer(
        split_by_season(features.model_table(panel), seasons=seasons)
    ).ridge().write().overwrite().save(path)
    return PipelineModel.load(path).transform(features.select_latest_season_rows(panel))
