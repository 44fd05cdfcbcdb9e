"""Lazy views of every project table over the raw tables, for analyses that write no output."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators.columns import has_required_columns
from yardline.plans import college, features, feeds, market, panel
from yardline.session import materialize_by_column, run_concurrently
from yardline.sources.payloads import parse_objects
from yardline.sources.raw import RawTables

# Platform data provides no features, so the model tables exclude it.
_BASE_FEATURE_SOURCES = ("seasons", "rosters", "snap_shares")
PROSPECT_SOURCES = (
    "draft_picks",
    "combine_results",
    "injury_seasons",
    "college_features",
)

# Raw columns required to join each optional source to the panel.
_JOIN_COLUMNS = {
    "snap_shares": {
        "snap_reports": ("pfr_player_id", "season", "game_type", "offense_pct"),
        "player_ids": ("pfr_id",),
    },
    "platform_players": {"player_payloads": ("payload_id", "fetched_at", "payload")},
    "draft_picks": {"draft_picks": ("gsis_id",)},
    "combine_results": {"combine_results": ("pfr_id",)},
    "injury_seasons": {"injury_reports": ("gsis_id", "season", "report_status")},
    "college_features": {
        "college_payloads": ("payload_id", "college_season", "category", "payload")
    },
}


class SourceViews:
    """Views of the same rows the jobs would write, across all seasons. Raw tables are read on demand."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        required: Mapping[str, Sequence[str]] | None = None,
    ):
        self.raw = RawTables(spark, raw_dir, required)

    @cached_property
    def seasons(self) -> DataFrame:
        """Regular-season totals."""
        return feeds.filter_regular_season(self.raw["seasonal_stats"])

    @cached_property
    def weekly_lines(self) -> DataFrame:
        """Regular-season weekly stat lines, including duplicates and corrections."""
        return feeds.filter_regular_season(self.raw["weekly_stats"])

    @cached_property
    def rosters(self) -> DataFrame:
        """Skill-position rows from the player ID crosswalk."""
        return feeds.rosters(self.raw["player_ids"])

    @cached_property
    def snap_shares(self) -> DataFrame:
        """Mean snap share per player and season."""
        return feeds.snap_shares(self.raw["snap_reports"], self.raw["player_ids"])

    @cached_property
    def draft_picks(self) -> DataFrame:
        """Draft picks keyed by the canonical player ID."""
        return feeds.draft_picks(self.raw["draft_picks"])

    @cached_property
    def combine_results(self) -> DataFrame:
        """Pre-draft scouting combine results."""
        return self.raw["combine_results"]

    @cached_property
    def injury_seasons(self) -> DataFrame:
        """Games missed per player and season."""
        return feeds.injury_seasons(self.raw["injury_reports"])

    @cached_property
    def platform_players(self) -> DataFrame:
        """Deduplicated skill-position players from the fantasy platform."""
        return market.extract_unique_players(parse_objects(self.raw["player_payloads"]))

    @cached_property
    def college_features(self) -> DataFrame:
        """Final-year college production. The payloads are parsed once, on first access."""
        return _build_college_features(self.raw["college_payloads"])

    def college_classes(self, draft_classes: Sequence[int]) -> DataFrame:
        """Build college features for the given draft classes, reading only the college seasons they require."""
        season_filter = F.col("college_season").isin(
            *college.get_required_college_years(draft_classes)
        )
        features_df = _build_college_features(
            self.raw["college_payloads"].filter(season_filter)
        )
        return features_df.filter(F.col("draft_season").isin(*draft_classes))

    @cached_property
    def exploration_panel(self) -> DataFrame:
        """All player-seasons, enriched with name, position and age."""
        return panel.exploration_panel(self.seasons, self.rosters)

    @cached_property
    def roster_panel(self) -> DataFrame:
        """Qualifying seasons joined to rosters only, which is sufficient to compute labels."""
        return panel.clean_panel(self.seasons, self.rosters)

    @cached_property
    def base_panel(self) -> DataFrame:
        """The panel without draft, combine, injury or college data."""
        return self._panel_of(*_BASE_FEATURE_SOURCES, "platform_players")

    @cached_property
    def clean_panel(self) -> DataFrame:
        """The panel with all sources joined."""
        return self._panel_of(
            *_BASE_FEATURE_SOURCES, "platform_players", *PROSPECT_SOURCES
        )

    @cached_property
    def base_model_table(self) -> DataFrame:
        """The model table built from the base feature sources."""
        return features.model_table(self._panel_of(*_BASE_FEATURE_SOURCES))

    @cached_property
    def model_table(self) -> DataFrame:
        """The model table with the full feature set."""
        return features.model_table(
            self._panel_of(*_BASE_FEATURE_SOURCES, *PROSPECT_SOURCES)
        )

    def both_model_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the base and full model tables, reading and aggregating the shared snap reports only once."""
        builders = {
            name: partial(getattr, self, name)
            for name in (*_BASE_FEATURE_SOURCES, *PROSPECT_SOURCES)
        }
        all_sources = build_joinable_sources(
            self.raw,
            builders | {"snap_shares": lambda: materialize_by_column(self.snap_shares)},
        )
        base_sources = {
            name: df
            for name, df in all_sources.items()
            if name in _BASE_FEATURE_SOURCES
        }
        return features.model_table(
            panel.clean_panel(**base_sources)
        ), features.model_table(panel.clean_panel(**all_sources))

    @cached_property
    def model_rows(self) -> DataFrame:
        """Model table rows with labels, prior points and the rookie flag, built without scanning the large feeds."""
        model_table = features.model_table(
            self._panel_of("seasons", "rosters", "draft_picks")
        )
        return model_table.select(
            *features.IDENTITY_COLUMNS,
            features.LABEL,
            "ppr_pts_next",
            *features.FEATURE_GROUPS["career"],
        )

    def sources(self, *names: str) -> dict[str, DataFrame]:
        """Load the requested views concurrently and return them keyed by name."""
        return run_concurrently(
            self.raw.spark, {name: partial(getattr, self, name) for name in names}
        )

    def _panel_of(self, *names: str) -> DataFrame:
        return panel.clean_panel(
            **build_joinable_sources(
                self.raw, {name: partial(getattr, self, name) for name in names}
            )
        )


def build_joinable_sources(
    raw_tables: RawTables, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build panel sources concurrently. Sources missing a required raw column are skipped with a warning."""

    def build_if_joinable(name: str) -> DataFrame | None:
        required_columns = _JOIN_COLUMNS.get(name, {}).items()
        is_joinable = all(
            has_required_columns(
                name.replace("_", " "), raw_tables.as_stored(table), columns
            )
            for table, columns in required_columns
        )
        return builders[name]() if is_joinable else None

    sources = run_concurrently(
        raw_tables.spark, {name: partial(build_if_joinable, name) for name in builders}
    )
    return {name: df for name, df in sources.items() if df is not None}


def _build_college_features(college_payloads: DataFrame) -> DataFrame:
    return college.features(
        materialize_by_column(
            college.seasons(college.parse_college_responses(college_payloads))
        )
    )
