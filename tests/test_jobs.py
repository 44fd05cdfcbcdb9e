"""Test the batch jobs and their CLI on the synthetic league dataset."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tests.support import (
    LARGE_DATA_CONF,
    assert_tables_equal,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)
from yardline.jobs.gather import ingest_base_sources, ingest_prospect_sources
from yardline.jobs.landing import LandingZone
from yardline.jobs.prepare import publish_model_table
from yardline.queries import landing_sql
from yardline.session import spark_settings
from yardline.sources.raw import RawTables, get_distinct_seasons

FAST_MODEL_ARGS = ("--models", "baseline", "ridge")


@pytest.fixture
def landing(spark, league, workspace):
    return LandingZone(RawTables(spark, league), workspace)


def test_load_covers_default_or_requested_seasons(landing):
    assert get_distinct_seasons(landing.seasonal_stats()) == list(range(2017, 2025))
    assert get_distinct_seasons(landing.seasonal_stats([1990, 2020, 2025])) == [
        2020,
        2025,
    ]


def test_feed_is_committed_per_season_unless_batched(landing):
    def get_write_ids(df):
        return {path.rsplit("/", 1)[1].split("-", 2)[2] for path in df.inputFiles()}

    assert len(get_write_ids(landing.weekly_stats([2018, 2019, 2020]))) == 3
    batched_landing = LandingZone(landing.raw, landing.workspace, seasons_per_write=3)
    assert (
        len(get_write_ids(batched_landing.weekly_stats([2018, 2019, 2020], force=True)))
        == 1
    )


def override_raw_columns(raw, **overrides):
    """Return a RawTables subclass that overrides the given columns of each table with SQL expressions."""

    class PatchedRawTables(RawTables):
        def as_stored(self, table):
            return raw.as_stored(table).withColumns(
                {name: F.expr(sql) for name, sql in overrides.get(table, {}).items()}
            )

    return PatchedRawTables


def test_ingestion_failure_in_last_season_preserves_earlier_seasons(
    spark, landing, league, workspace, tmp_path
):
    failing_exprs = {"targets": "IF(season = 2024, raise_error('stop'), targets)"}
    failing_raw = override_raw_columns(
        landing.raw, seasonal_stats=failing_exprs, weekly_stats=failing_exprs
    )(spark, league)
    with pytest.raises(PySparkException):
        ingest_base_sources(LandingZone(failing_raw, workspace))
    assert workspace.season_store("seasonal_stats").finished() == set(range(2006, 2024))
    assert workspace.season_store("weekly_stats").finished() == set(range(2012, 2024))
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path / "seasons").items()
        if "season=2024" not in str(path)
    }
    assert_tables_equal(
        ingest_base_sources(landing), run_sql(landing_sql.BASE_SOURCE_COVERAGE, league)
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_empty_college_season_is_retried_and_never_overwrites_existing_data(
    spark, landing, league, tmp_path
):
    rate_limited_cls = override_raw_columns(
        landing.raw,
        college_payloads={"http_status": "IF(college_season = 2020, 429, http_status)"},
    )
    rate_limited_landing = LandingZone(
        rate_limited_cls(spark, league), landing.workspace
    )
    assert 2020 not in get_distinct_seasons(
        rate_limited_landing.college_features(), "college_season"
    )
    mtimes_before = get_file_mtimes(tmp_path / "seasons/college_seasons")
    mtimes_before |= get_file_mtimes(
        tmp_path / "seasons/college_features/draft_season=2020"
    )
    expected = run_sql(landing_sql.COLLEGE_FEATURES, league)
    assert_tables_equal(landing.college_features(), expected)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    rate_limited_landing.college_seasons([2020], force=True)
    assert_tables_equal(landing.college_features(), expected)


def test_large_season_is_written_by_multiple_tasks(spark, workspace, tmp_path):
    columns = ["string(id) AS gsis_id", "2020 AS season", "'Out' AS report_status"]
    spark.range(0, 20_000, numPartitions=8).selectExpr(*columns).write.parquet(
        f"{tmp_path}/raw/injury_reports.parquet"
    )
    with spark_settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"},
    ):
        stored_df = LandingZone(
            RawTables(spark, f"{tmp_path}/raw"), workspace
        ).injury_seasons([2020])
    assert len(stored_df.inputFiles()) >= 4 and stored_df.count() == 20_000


def test_rejected_payloads_are_recorded_alongside_loaded_data(
    spark, landing, league, tmp_path
):
    loaders = {
        "snapshots/platform_players_rejects/a": (
            "player_payloads",
            landing.platform_players,
        ),
        "snapshots/platform_stats_rejects/a": (
            "stats_payloads",
            landing.platform_stats,
        ),
        "snapshots/college_records_rejects/a": (
            "college_payloads",
            landing.college_records,
        ),
        "seasons/college_seasons_rejects": (
            "college_payloads",
            landing.college_seasons,
        ),
    }
    for rejects_dir, (source, load) in loaders.items():
        load()
        query = f"SELECT payload_id, problem FROM ({landing_sql.REJECTED_PAYLOADS}) WHERE source = '{source}'"
        expected = run_sql(query, league)
        assert expected.num_rows > 0
        assert_tables_equal(
            spark.read.parquet(str(tmp_path / rejects_dir)).select(
                "payload_id", "problem"
            ),
            expected,
        )


def test_market_ranks_are_stored_in_order(landing, tmp_path):
    landing.market_ranks(2023)
    files = sorted((tmp_path / "seasons/market_ranks/season=2023").glob("*.parquet"))
    ranks = [
        rank
        for path in files
        for rank in pq.read_table(path)["search_rank"].to_pylist()
    ]
    assert len(ranks) > 100 and ranks == sorted(ranks)


def test_forced_draft_class_load_reloads_previous_four_college_seasons(
    landing, tmp_path
):
    landing.college_features([2020, 2022])
    mtimes_before = get_file_mtimes(tmp_path / "seasons/college_seasons")
    assert get_distinct_seasons(
        landing.college_features([2022, 1990], force=True), "draft_season"
    ) == [2022]
    overwritten_partitions = {
        path.parent.name for path in mtimes_before if not path.exists()
    }
    assert overwritten_partitions == {
        f"college_season={year}" for year in range(2018, 2022)
    }


def test_empty_college_table_is_not_published(landing, workspace):
    coverage_df = ingest_prospect_sources(landing, [1990])
    assert collect_sorted_rows(coverage_df.drop("table_name")) == [(0, 0, [])] * 4
    assert workspace.tables.exists("injuries") and not workspace.tables.exists(
        "college_stats"
    )


def test_invalid_model_table_does_not_overwrite_published_table(frame, workspace):
    schema = "dynasty_value DOUBLE, ppr_pts_next DOUBLE, age_at_season DOUBLE, is_rookie INT, ppr_pts_prev1 DOUBLE"
    valid_row = (1.0, 1.0, 22.0, 1, 5.0)
    publish_model_table(workspace, frame(schema, valid_row))
    with pytest.raises(ValueError, match="1 rows break age_filled"):
        publish_model_table(workspace, frame(schema, (2.0, 2.0, None, 0, 0.0)))
    assert collect_sorted_rows(workspace.tables.read("model_ready")) == [valid_row]
