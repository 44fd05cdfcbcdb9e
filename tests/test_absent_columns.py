"""Tests for queries on raw tables with a column missing from some or all files."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_tables_equal, run_sql
from yardline.plans.quality import REQUIRED_RAW_COLUMNS
from yardline.queries import (
    landing,
    landing_sql,
    panels,
    panels_sql,
    weekly,
    weekly_sql,
)
from yardline.session import run_concurrently
from yardline.sources.raw import stream_raw
from yardline.streaming import feeds as streams


@pytest.fixture
def rewritten(league, tmp_path_factory):
    """Return a factory that copies the league data, splitting each named table into files with the given function."""

    def build(**splitters):
        folder = tmp_path_factory.mktemp("raw")
        for path in Path(league).iterdir():
            if path.stem not in splitters:
                shutil.copy(path, folder)
                continue
            (folder / path.name).mkdir()
            for i, part in enumerate(splitters[path.stem](pq.read_table(path))):
                pq.write_table(part, folder / path.name / f"{i}.parquet")
        return str(folder)

    return build


def make_column_dropper(column):
    return lambda table: [table.drop_columns(column)]


@pytest.mark.parametrize("turn", range(max(map(len, REQUIRED_RAW_COLUMNS.values()))))
def test_validation_logs_missing_columns_and_reports_all_rules(
    spark, rewritten, caplog, turn
):
    dropped = {
        table: columns[turn]
        for table, columns in REQUIRED_RAW_COLUMNS.items()
        if turn < len(columns)
    }
    folder = rewritten(
        **{table: make_column_dropper(column) for table, column in dropped.items()}
    )

    def count_rules(query):
        return len(query(spark, folder).collect())

    queries = landing.validate_base_sources, landing.validate_prospect_sources
    assert list(
        run_concurrently(
            spark, {query: partial(count_rules, query) for query in queries}
        ).values()
    ) == [10, 14]
    assert set(caplog.messages) == {
        f"{table} lacks the required columns {name}." for table, name in dropped.items()
    }


def test_panel_skips_snap_shares_when_join_key_is_missing(
    spark, league, rewritten, caplog
):
    panel_df = panels.build_base_panel(
        spark, rewritten(player_ids=make_column_dropper("pfr_id"))
    )
    assert_tables_equal(
        panel_df,
        run_sql(panels_sql.BASE_PANEL, league).drop_columns(["pfr_id", "avg_snap_pct"]),
    )
    assert caplog.messages == ["Skipping snap shares: no column pfr_id."]


@pytest.mark.parametrize("order", [1, -1])
def test_reads_column_present_in_only_some_files(spark, league, rewritten, order):
    folder = rewritten(
        weekly_stats=lambda table: [table[:50].drop_columns("snap_pct"), table][::order]
    )
    assert_tables_equal(
        weekly.weekly_snap_shares(spark, folder),
        run_sql(weekly_sql.WEEKLY_SNAP_SHARES, league),
    )


def test_reads_files_with_conflicting_column_types(spark, league, rewritten):
    def cast_round_to_string(table):
        return table.set_column(
            table.schema.get_field_index("round"),
            "round",
            table["round"].cast(pa.string()),
        )

    folder = rewritten(
        draft_picks=lambda table: [
            table[:50],
            cast_round_to_string(table[50:90]),
            table[90:],
        ]
    )
    assert_tables_equal(
        landing.load_draft_picks(spark, folder),
        run_sql(landing_sql.DRAFT_PICKS, league),
    )


def drop_game_type_from_first_part(table):
    return [table[:900].drop_columns("game_type"), table[900:]]


@pytest.mark.parametrize(
    "cut", [make_column_dropper("game_type"), drop_game_type_from_first_part]
)
def test_stream_and_batch_count_all_reports_in_files_missing_game_type(
    spark, league, rewritten, tmp_path, cut
):
    folder = rewritten(injury_reports=cut)
    source = stream_raw(
        spark, f"{folder}/injury_reports.parquet", "injury_reports", files_per_batch=1
    )
    batch = landing.load_injury_seasons(spark, folder).toArrow()
    assert_tables_equal(streams.injury_seasons(source, str(tmp_path)).catch_up(), batch)
    regular_season_only = run_sql(landing_sql.INJURY_SEASONS, league)
    assert sum(batch["games_missed"].to_pylist()) > sum(
        regular_season_only["games_missed"].to_pylist()
    )
