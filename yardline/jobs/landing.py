"""Incrementally load sources into the workspace, skipping stored data unless a reload is forced."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.football import DEFAULT_SEASONS
from yardline.plans import college, feeds, market
from yardline.session import cached, log
from yardline.sources.payloads import parse_objects, get_rejected_payloads
from yardline.sources.raw import RawTables, get_distinct_seasons
from yardline.sources.workspace import Workspace


@dataclass(frozen=True)
class SeasonsThrough:
    """Selects all seasons available in the source, up to and including ``last``."""

    last: int


# Seasons to load. ALL_SEASONS selects every season available in the source.
Seasons = Iterable[int] | SeasonsThrough | None
ALL_SEASONS = None

_COLLEGE_YEAR = "college_season"


class LandingZone:
    """Incremental loader with one method per source. Each writes missing data and returns the stored rows.

    Seasons are committed in batches of ``seasons_per_write`` (one by default). ``force`` overwrites
    the requested seasons, or the snapshot, with the current source data. Payloads that yield no
    records are stored alongside their dataset, under a name ending in ``_rejects``.
    """

    def __init__(
        self, raw: RawTables, workspace: Workspace, seasons_per_write: int = 1
    ):
        self.raw = raw
        self.workspace = workspace
        self._seasons_per_write = seasons_per_write

    def seasonal_stats(
        self, seasons: Seasons = DEFAULT_SEASONS, force: bool = False
    ) -> DataFrame:
        """Load regular-season totals per player."""
        df = feeds.filter_regular_season(self.raw["seasonal_stats"])
        return self._by_season(
            "seasonal_stats", df, self._resolve("seasonal_stats", seasons), force
        )

    def weekly_stats(
        self, seasons: Seasons = DEFAULT_SEASONS, force: bool = False
    ) -> DataFrame:
        """Load regular-season weekly stats, including all duplicates and corrections."""
        df = feeds.filter_regular_season(self.raw["weekly_stats"])
        return self._by_season(
            "weekly_stats", df, self._resolve("weekly_stats", seasons), force
        )

    def snap_shares(
        self, seasons: Seasons = DEFAULT_SEASONS, force: bool = False
    ) -> DataFrame:
        """Load the mean offensive snap share per player and season."""
        df = self._aggregated(
            feeds.snap_shares(
                self.raw["snap_reports"], self.raw["player_ids"], in_parts=True
            )
        )
        return self._by_season(
            "snap_shares", df, self._resolve("snap_reports", seasons), force
        )

    def draft_picks(
        self, seasons: Seasons = DEFAULT_SEASONS, force: bool = False
    ) -> DataFrame:
        """Load draft picks keyed by the canonical player id."""
        df = feeds.draft_picks(self.raw["draft_picks"])
        return self._by_season(
            "draft_picks", df, self._resolve("draft_picks", seasons), force
        )

    def combine_results(
        self, seasons: Seasons = DEFAULT_SEASONS, force: bool = False
    ) -> DataFrame:
        """Load pre-draft athletic test results."""
        df = self.raw["combine_results"]
        return self._by_season(
            "combine_results", df, self._resolve("combine_results", seasons), force
        )

    def injury_seasons(
        self, seasons: Seasons = DEFAULT_SEASONS, force: bool = False
    ) -> DataFrame:
        """Load games missed and the long-absence flag per player and season."""
        df = self._aggregated(feeds.injury_seasons(self.raw["injury_reports"]))
        return self._by_season(
            "injury_seasons", df, self._resolve("injury_reports", seasons), force
        )

    def rosters(self, force: bool = False) -> DataFrame:
        """Load skill-position players with their biographical data and external ids."""
        return self.workspace.snapshot(
            "rosters", feeds.rosters(self.raw["player_ids"]), force
        )

    def platform_players(self, force: bool = False) -> DataFrame:
        """Load the fantasy platform's skill-position players."""
        pages = parse_objects(self.raw["player_payloads"])
        return self._snapshot_with_rejects(
            "platform_players", pages, market.extract_unique_players, force
        )

    def market_ranks(self, season: int, force: bool = False) -> DataFrame:
        """Store the platform's search ranks under ``season``. ``force`` does not reload the player snapshot."""
        return self._by_season(
            "market_ranks",
            market.market_ranks(self.platform_players(), season),
            [season],
            force,
        )

    def platform_stats(self, force: bool = False) -> DataFrame:
        """Load the platform's free-form statistics, one row per response and statistic."""
        responses = parse_objects(self.raw["stats_payloads"])
        return self._snapshot_with_rejects(
            "platform_stats", responses, market.extract_stat_values, force
        )

    def college_records(self, force: bool = False) -> DataFrame:
        """Load all stat records from valid college responses, as strings."""
        responses = college.parse_college_responses(self.raw["college_payloads"])
        return self._snapshot_with_rejects(
            "college_records", responses, college.extract_stat_records, force
        )

    def college_seasons(
        self, years: Seasons = ALL_SEASONS, force: bool = False
    ) -> DataFrame:
        """Load college stats in wide format, one row per player, year and team.

        A year whose responses contain no records is treated as an outage. It is not marked as stored,
        so the next load retries it, and its existing rows are preserved even when ``force`` is set.
        """
        payloads = self.raw.as_stored("college_payloads")
        requested_years = self._resolve("college_payloads", years, _COLLEGE_YEAR)
        store = self.workspace.season_store("college_seasons", _COLLEGE_YEAR)
        rejects_store = self.workspace.season_store(
            "college_seasons_rejects", _COLLEGE_YEAR
        )

        def write_batch(batch_years: Sequence[int]) -> None:
            with cached(
                college.parse_college_responses(
                    payloads.filter(F.col(_COLLEGE_YEAR).isin(*batch_years))
                )
            ) as parsed_df:
                rejects_store.replace(get_rejected_payloads(parsed_df), batch_years)
                years_with_data = get_distinct_seasons(
                    parsed_df.filter("size(body) > 0"), _COLLEGE_YEAR
                )
                if years_with_data:
                    store.replace(
                        self._aggregated(college.seasons(parsed_df), _COLLEGE_YEAR),
                        years_with_data,
                    )

        store.in_steps(
            write_batch, store.pending(requested_years, force), self._seasons_per_write
        )
        responses = college.parse_college_responses(payloads)
        _warn_on_rejects(
            "college_seasons",
            rejects_store.read(
                requested_years, get_rejected_payloads(responses).schema
            ),
        )
        if missing_years := store.pending(requested_years):
            log.warning(
                "The college years %s have no records; the next load will try them again.",
                missing_years,
            )
        return store.read(requested_years, college.seasons(responses).schema)

    def college_features(
        self, draft_classes: Seasons = ALL_SEASONS, force: bool = False
    ) -> DataFrame:
        """Load final-year production per draft class. ``force`` reloads all four input years of each class.

        A class is recomputed when any of its input years was written after it. Each year feeds four
        classes, so they are computed in one job; interrupting that job loses no loaded data.
        """
        classes = self._resolve(
            "college_payloads", draft_classes, _COLLEGE_YEAR, shift=1
        )
        df = college.features(
            self.college_seasons(college.get_required_college_years(classes), force)
        )
        store = self.workspace.season_store("college_features", "draft_season")
        loaded_at = self.workspace.season_store(
            "college_seasons", _COLLEGE_YEAR
        ).finished_at()
        derived_at = store.finished_at()

        def is_stale(draft_class: int) -> bool:
            last_loaded_at = max(
                loaded_at.get(year, 0)
                for year in college.get_required_college_years([draft_class])
            )
            return draft_class - 1 in loaded_at and last_loaded_at >= derived_at.get(
                draft_class, 0
            )

        if stale_classes := list(filter(is_stale, classes)):
            store.replace(df.hint("rebalance", "draft_season"), stale_classes)
        return store.read(classes, df.schema)

    def _by_season(
        self, name: str, df: DataFrame, seasons: Sequence[int], force: bool
    ) -> DataFrame:
        store = self.workspace.season_store(name)
        store.load(df, seasons, force, self._seasons_per_write)
        return store.read(seasons, df.schema)

    def _resolve(
        self, source: str, seasons: Seasons, column: str = "season", shift: int = 0
    ) -> list[int]:
        if isinstance(seasons, Iterable):
            return list(seasons)
        available_seasons = (
            season + shift
            for season in get_distinct_seasons(self.raw.as_stored(source), column)
        )
        return [
            season
            for season in available_seasons
            if seasons is ALL_SEASONS or season <= seasons.last
        ]

    def _aggregated(self, df: DataFrame, column: str = "season") -> DataFrame:
        """Rebalance multi-season writes, as aggregation spreads each season over all tasks. Spark splits large ones."""
        return df.hint("rebalance", column) if self._seasons_per_write > 1 else df

    def _snapshot_with_rejects(
        self,
        name: str,
        parsed_df: DataFrame,
        extract_rows: Callable[[DataFrame], DataFrame],
        force: bool,
    ) -> DataFrame:
        with cached(parsed_df):
            _warn_on_rejects(
                name,
                self.workspace.snapshot(
                    f"{name}_rejects", get_rejected_payloads(parsed_df), force
                ),
            )
            return self.workspace.snapshot(name, extract_rows(parsed_df), force)


def _warn_on_rejects(name: str, rejects_df: DataFrame) -> None:
    if count := rejects_df.count():
        log.warning(
            "%d responses gave nothing for %s; they are listed in %s_rejects.",
            count,
            name,
            name,
        )
