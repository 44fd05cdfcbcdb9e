"""Queries for model inputs, predictions, rankings and comparisons."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.football import PLAYER_SEASON_KEY, SKILL_POSITIONS
from yardline.functions.aggregates import regression_metrics
from yardline.jobs import end_to_end, train
from yardline.jobs.landing import LandingZone
from yardline.jobs.prepare import BASE_MODEL_TABLE, MODEL_TABLE, publish_model_table
from yardline.models import experiments, prospects, scaling
from yardline.models.selection import select_best_model
from yardline.models.split import (
    TEST,
    TRAIN,
    VALIDATION,
    DatasetSplit,
    SplitSeasons,
    split_by_season,
)
from yardline.models.trainer import PREVIOUS_POINTS, Trainer
from yardline.operators.ranking import top_k
from yardline.plans import features, panel, rankings
from yardline.plans.features import LABEL
from yardline.plans.views import SourceViews
from yardline.session import materialize_by_column, run_concurrently
from yardline.sources.raw import RawTables
from yardline.sources.workspace import Workspace

# Features under evaluation in the second model iteration.
V2_FEATURES = """
    is_rookie games_missed_prev1 career_games_missed_rate ir_flag_prev1 draft_pick draft_round age_at_draft is_undrafted
    combine_forty combine_weight combine_height combine_vertical combine_bench
    college_rec_yards college_rec_tds college_targets college_rush_yards college_rush_tds college_dominator_rate
""".split()

TOP_PLAYER_COUNT = 30
INCOMING_DRAFT_SEASON = 2025


def _build_split(spark: SparkSession, data_dir: str) -> DatasetSplit:
    return split_by_season(SourceViews(spark, data_dir).model_table)


def _build_trainer(spark: SparkSession, data_dir: str) -> Trainer:
    return Trainer(_build_split(spark, data_dir))


def _predict_holdout(trainer: Trainer, model: PipelineModel) -> DataFrame:
    predictions_df = model.transform(trainer.split.part(VALIDATION, TEST))
    return predictions_df.select(
        *PLAYER_SEASON_KEY,
        "split",
        F.col(LABEL).alias(rankings.ACTUAL),
        rankings.PREDICTED,
    )


def _get_ridge_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    trainer = _build_trainer(spark, data_dir)
    return rankings.compute_prediction_errors(
        trainer.ridge().transform(trainer.split.part(TEST))
    )


def _get_latest_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    panel_df = materialize_by_column(SourceViews(spark, data_dir).clean_panel)
    return train.score_latest_season(Workspace.fresh(spark), panel_df)


def _publish_model_tables(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.fresh(spark)
    base_df, full_df = SourceViews(spark, data_dir).both_model_tables()
    publish_tasks = {
        BASE_MODEL_TABLE: lambda: publish_model_table(
            workspace, base_df, BASE_MODEL_TABLE
        ),
        MODEL_TABLE: lambda: publish_model_table(workspace, full_df),
    }
    run_concurrently(spark, publish_tasks)
    return workspace


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and features, with each row assigned to train, validation or test by season."""
    split = _build_split(spark, data_dir)
    return split.rows.select(*PLAYER_SEASON_KEY, "split", LABEL, *split.features)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation value, centre and scale from the training set."""
    split = _build_split(spark, data_dir)
    return scaling.compute_feature_statistics(split.part(TRAIN), split.features)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the training medians in a single pass, with a relative rank error of at most 0.001."""
    model_df = SourceViews(spark, data_dir).model_table
    return scaling.approximate_medians(
        model_df.filter(F.col("season") <= SplitSeasons().train_through),
        features.FEATURES,
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed and scaled features for all splits. Features with no training values are null in every row."""
    split = _build_split(spark, data_dir)
    scaling_exprs = {
        scale.feature: scale.sql
        for scale in scaling.fit_scaling(split.part(TRAIN), split.features)
    }
    select_exprs = (
        f"{scaling_exprs.get(feature, 'double(NULL)')} AS {feature}"
        for feature in split.features
    )
    return split.rows.selectExpr(*PLAYER_SEASON_KEY, "split", LABEL, *select_exprs)


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for a baseline that uses the previous season's points as its prediction."""
    model_df = features.model_table(SourceViews(spark, data_dir).roster_panel)
    holdout_df = model_df.withColumn(
        "split", SplitSeasons().name_of(F.col("season"))
    ).filter(F.col("split") != TRAIN)
    return holdout_df.groupBy("split").agg(
        *regression_metrics(F.col(LABEL), F.expr(PREVIOUS_POINTS))
    )


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares predictions for the validation and test seasons."""
    trainer = _build_trainer(spark, data_dir)
    return _predict_holdout(trainer, trainer.least_squares())


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge predictions for the validation and test seasons."""
    trainer = _build_trainer(spark, data_dir)
    return _predict_holdout(trainer, trainer.ridge())


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for the validation and test seasons."""
    trainer = _build_trainer(spark, data_dir)
    return _predict_holdout(trainer, trainer.forest())


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient boosting predictions for the validation and test seasons."""
    trainer = _build_trainer(spark, data_dir)
    return _predict_holdout(trainer, trainer.boosting())


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error after each boosting round, for tuning the number of rounds."""
    trainer = _build_trainer(spark, data_dir)
    return trainer.learning_curve(trainer.boosting())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance."""
    trainer = _build_trainer(spark, data_dir)
    return trainer.importances(trainer.forest())


def new_feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance rank of each v2 feature, both overall and within the v2 set."""
    v2_importance_df = feature_importance(spark, data_dir).filter(
        F.col("feature").isin(V2_FEATURES)
    )
    return top_k(v2_importance_df, ["importance_rank"], len(V2_FEATURES), "new_rank")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all five candidate models on the validation season and the best model on the test season."""
    return select_best_model(_build_trainer(spark, data_dir)).leaderboard


def train_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling job on the published model table and rank test-season players with the best model."""
    workspace = Workspace.fresh(spark)
    publish_model_table(workspace, SourceViews(spark, data_dir).model_table)
    return train.train_and_rank(workspace)


def modelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's ranking, annotated with position, rookie and error ranks and group-level metrics."""
    workspace = Workspace.fresh(spark)
    publish_model_table(workspace, SourceViews(spark, data_dir).model_table)
    train.train_and_rank(workspace)
    return train.build_annotated_ranking(workspace)


def base_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and rank without draft, combine, injury or college data, adding the best model's validation MAE."""
    workspace = Workspace.fresh(spark)
    publish_model_table(
        workspace, SourceViews(spark, data_dir).base_model_table, BASE_MODEL_TABLE
    )
    ranking_df = train.train_and_rank(workspace, BASE_MODEL_TABLE)
    best_model_df = workspace.tables.read(f"{BASE_MODEL_TABLE}_leaderboard").filter(
        "is_best"
    )
    return ranking_df.withColumn("best_mae", best_model_df.select("mae").scalar())


def draft_class_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the incoming draft class using only draft capital, combine results and college production."""
    views = SourceViews(spark, data_dir)
    profiles_df = panel.build_player_profiles(
        **views.sources("rosters", "draft_picks", "combine_results", "college_features")
    )
    return prospects.draft_class_board(
        profiles_df, views.seasons, INCOMING_DRAFT_SEASON
    )


def raw_to_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the raw tables and return the top 30 players."""
    ranking_df = end_to_end.run_pipeline(
        LandingZone(RawTables(spark, data_dir), Workspace.fresh(spark))
    )
    return ranking_df.filter(F.col("predicted_rank") <= TOP_PLAYER_COUNT)


def compare_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate model's validation metrics on the base and full model tables."""
    workspace = _publish_model_tables(spark, data_dir)
    train.train_iterations(workspace)
    return train.compare_iterations(workspace)


def compare_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest feature importances with and without the additional sources."""
    return train.compare_iteration_importances(_publish_model_tables(spark, data_dir))


def iteration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each iteration's dataset, best model and top features, and whether v2 improved on v1."""
    workspace = _publish_model_tables(spark, data_dir)
    return train.summarize_iterations(workspace, train.train_iterations(workspace))


def overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all test-season players by ridge prediction and include their actual values."""
    return rankings.rank_players(_get_ridge_test_outcomes(spark, data_dir))


def position_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 players per position by predicted value."""
    return rankings.get_top_per_position(overall_ranking(spark, data_dir))


def rookie_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 rookies by predicted value."""
    return rankings.get_top_rookies(overall_ranking(spark, data_dir))


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 test-season players with the largest absolute ridge prediction errors."""
    return rankings.get_largest_errors(overall_ranking(spark, data_dir))


def cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's test metrics for rookies, veterans and all players."""
    return rankings.compute_cohort_metrics(_get_ridge_test_outcomes(spark, data_dir))


def position_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between ridge test predictions and actual values for each position."""
    return rankings.evaluate_by_position(_get_ridge_test_outcomes(spark, data_dir))


def score_latest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the draft board by ranking the latest season's players with the saved and reloaded ridge model."""
    return rankings.build_draft_board(_get_latest_season_scores(spark, data_dir))


def market_value_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the draft board with the platform's ranks to find overvalued and undervalued players."""
    return rankings.compute_market_rank_gaps(_get_latest_season_scores(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ridge validation error with each additional source's features removed in turn."""
    return experiments.ablate_sources(_build_trainer(spark, data_dir))


def position_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-position ridge models with the shared model on the validation season."""
    comparison_df = experiments.compare_group_models(
        _build_split(spark, data_dir), "position", SKILL_POSITIONS
    )
    return comparison_df.withColumnRenamed("own_mae", "position_mae")


def undrafted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-draft-status models with the shared model, since undrafted players lack all draft features."""
    return experiments.compare_group_models(
        _build_split(spark, data_dir), "is_undrafted", [0, 1]
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each season, compare a ridge model trained on all prior seasons with the baseline."""
    return experiments.run_walk_forward_validation(
        SourceViews(spark, data_dir).model_table
    )
