"""Split the model table by season, so that models are always evaluated on seasons after their training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.operators.columns import get_available_columns
from yardline.plans.features import FEATURES, LEAKAGE_COLUMNS
from yardline.session import log, materialize_by_column, create_small_df
from yardline.sources.raw import get_distinct_seasons

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Sentinel for the split that uses the model table's latest season as the test set.
LATEST_SPLIT = None


@dataclass(frozen=True)
class SplitSeasons:
    """The seasons assigned to the training, validation and test sets.

    Labels look two seasons ahead, so the latest training labels include points scored
    in the validation and test seasons.
    """

    train_through: int = 2021
    validation: int = 2022
    test: int = 2023

    def __post_init__(self) -> None:
        if not self.train_through < self.validation < self.test:
            raise ValueError(
                f"Training, validation and test seasons must follow one another: {self}."
            )

    @classmethod
    def ending_in(cls, test_season: int) -> SplitSeasons:
        """Return the split that tests on ``test_season``, validates on the prior season and trains on all earlier ones."""
        return cls(test_season - 2, test_season - 1, test_season)

    @classmethod
    def latest(cls, model_table: DataFrame) -> SplitSeasons:
        """Return the split that tests on the table's latest season."""
        seasons = get_distinct_seasons(model_table)
        if not seasons:
            raise ValueError(
                "The model table has no rows. Its labels end two seasons before the loaded data does."
            )
        return cls.ending_in(seasons[-1])

    def name_of(self, season: Column) -> Column:
        """Return the split name for a season, or null if the season is not in any split."""
        return F.coalesce(
            *(
                F.when(condition, name)
                for name, condition in self.conditions(season).items()
            )
        )

    def conditions(self, season: Column) -> dict[str, Column]:
        """Return each split's season filter, in a form that supports predicate pushdown."""
        return {
            TRAIN: season <= self.train_through,
            VALIDATION: season == self.validation,
            TEST: season == self.test,
        }


@dataclass(frozen=True)
class DatasetSplit:
    """The model table's rows with a ``split`` column, its usable features and the row count of each split."""

    rows: DataFrame
    features: tuple[str, ...]
    sizes: dict[str, int]
    seasons: SplitSeasons

    def part(self, *split_names: str) -> DataFrame:
        """Return the rows in the given splits. Other splits are pruned at scan time."""
        conditions = self.seasons.conditions(F.col("season"))
        return self.rows.filter(
            F.col("split").isin(*split_names)
            & reduce(or_, (conditions[name] for name in split_names))
        )

    def size_report(self) -> DataFrame:
        """Return the ``row_count`` of each ``split``."""
        return create_small_df(
            self.rows.sparkSession, self.sizes.items(), "split STRING, row_count BIGINT"
        )


def get_usable_features(
    df: DataFrame, requested_features: Sequence[str] = FEATURES
) -> tuple[str, ...]:
    """Return the requested features present in ``df``. Raise ``ValueError`` if any requested feature leaks the label."""
    leakage_cols = [
        feature for feature in requested_features if feature.lower() in LEAKAGE_COLUMNS
    ]
    if leakage_cols:
        raise ValueError(
            f"These columns give the label away and cannot be features: {', '.join(leakage_cols)}."
        )
    return tuple(get_available_columns(df, requested_features))


def split_by_season(
    model_table: DataFrame,
    requested_features: Sequence[str] = FEATURES,
    seasons: SplitSeasons | None = SplitSeasons(),
    is_stored: bool = False,
) -> DatasetSplit:
    """Split the table and, unless ``is_stored``, materialize it for repeated training passes. No split may be empty."""
    features = get_usable_features(model_table, requested_features)
    if seasons is LATEST_SPLIT:
        seasons = SplitSeasons.latest(model_table)
    split_df = model_table.withColumn("split", seasons.name_of(F.col("season"))).filter(
        "split IS NOT NULL"
    )
    if not is_stored:
        split_df = materialize_by_column(split_df, partition="split")
    row_counts = dict(split_df.groupBy("split").count().collect())
    empty_splits = [
        name for name in (TRAIN, VALIDATION, TEST) if name not in row_counts
    ]
    if empty_splits:
        raise ValueError(
            f"The model table has no {' and no '.join(empty_splits)} rows for {seasons}. "
            "Its labels end two seasons before the loaded data does."
        )
    log.info("Rows per split of %s: %s.", seasons, row_counts)
    return DatasetSplit(split_df, features, row_counts, seasons)
