"""Guard against physical plan regressions that would hurt performance on large inputs."""

import re
from collections import Counter
from datetime import datetime

import pytest

from tests.league import write_raw_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_tables_equal,
    get_physical_plan,
    capture_stage_task_counts,
)
from yardline import session
from yardline.models.selection import evaluate
from yardline.models.split import VALIDATION, split_by_season
from yardline.models.trainer import CANDIDATES, Trainer
from yardline.plans import college, feeds, panel, weekly
from yardline.plans.views import SourceViews
from yardline.queries import weekly as weekly_queries
from yardline.session import materialize_by_column, spark_settings


@pytest.fixture
def views(spark, league):
    untruncated_plan_conf = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with spark_settings(spark, LARGE_DATA_CONF | untruncated_plan_conf):
        yield SourceViews(spark, league)


def test_model_table_plan_has_one_window_and_no_python_udfs_or_cross_joins(views):
    plan = get_physical_plan(views.model_table)
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
    assert len(re.findall(r"- Window \[", plan)) == 1


def test_model_table_shuffles_season_rows_twice(views):
    leftmost_branch = (
        get_physical_plan(views.model_table).split("- Window [")[1].split("FileScan")[0]
    )
    shuffle_keys = [
        re.sub(r"#\d+", "", key)
        for key in re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)", leftmost_branch
        )
    ]
    assert shuffle_keys == ["player_id", "player_id, season"]


def test_latest_season_subquery_scans_only_seasonal_stats(views):
    subquery = get_physical_plan(views.model_table).split("- Window [")[0]
    assert set(re.findall(r"(\w+)\.parquet", subquery)) == {"seasonal_stats"}
    assert "Join" not in subquery


def test_snap_reports_use_predicate_pushdown_and_aggregate_before_join(views):
    plan_above_scan, scan = re.split(
        r"FileScan parquet \[pfr_player_id",
        get_physical_plan(views.snap_shares.where("season = 2020")),
    )
    assert "partial_sum(offense_pct" in plan_above_scan.split("Exchange")[-1]
    assert "EqualTo(game_type,REG), EqualTo(season,2020)" in scan
    assert (
        "ReadSchema: struct<pfr_player_id:string,season:int,game_type:string,offense_pct:double>"
        in scan
    )


def test_college_season_filter_is_pushed_down_to_payload_scan(views):
    seasons_df = college.seasons(
        college.parse_college_responses(views.raw["college_payloads"])
    )
    assert "EqualTo(college_season,2020)" in get_physical_plan(
        seasons_df.where("college_season = 2020")
    )


def test_stat_lines_of_unidentified_players_do_not_cause_skew(views):
    assert "Window" not in get_physical_plan(
        weekly.get_latest_stat_lines(views.weekly_lines)
    )
    quartiles_df = weekly.approximate_quartiles(views.weekly_lines, views.rosters)
    assert re.search(
        r"SortMergeJoin \[player_id#\d+, _salt", get_physical_plan(quartiles_df)
    )
    assert "weekly_stats" not in get_physical_plan(quartiles_df)


def test_model_table_limits_repeated_scans_of_small_sources(views, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize_by_column(df)

    monkeypatch.setattr(panel, "materialize_by_column", capture_plan_and_materialize)
    plans.append(get_physical_plan(views.model_table))
    scans = Counter(re.findall(r"(\w+)\.parquet", "".join(plans)))
    assert (
        scans["player_ids"] <= 3
        and scans["draft_picks"]
        == scans["combine_results"]
        == scans["snap_reports"]
        == 1
    )


def test_college_records_are_hash_aggregated_before_sorting(views):
    plan = get_physical_plan(
        college.seasons(college.parse_college_responses(views.raw["college_payloads"]))
    )
    assert "HashAggregate" in plan.rpartition("Sort")[2].partition("Generate")[0]


def test_all_candidates_are_validated_in_one_pruned_scan(views):
    trainer = Trainer(split_by_season(views.model_rows))
    plan = get_physical_plan(
        evaluate(trainer.fit_all(CANDIDATES[:3]), trainer.split.part(VALIDATION))
    )
    assert plan.count("FileScan") == 1 and "full_name" not in plan
    assert re.search(r"PartitionFilters: \[[^]]*= validation", plan)


@pytest.mark.parametrize(
    "query",
    [
        weekly_queries.merge_weekly_corrections,
        weekly_queries.team_context_features,
        weekly_queries.weekly_consistency,
        weekly_queries.weekly_season_reconciliation,
    ],
)
def test_sort_parallelism_scales_with_weekly_row_count(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    base_row = {"season": 2020, "season_type": "REG", "fantasy_points_ppr": 1.0}
    weekly_row = base_row | {
        "week": 1,
        "recent_team": "A",
        "loaded_at": datetime(2020, 9, 9),
    }
    write_raw_table(
        tmp_path / "weekly_stats.parquet",
        "weekly_stats",
        [weekly_row | {"player_id": f"p{n}"} for n in range(80)],
    )
    mismatched_season_row = base_row | {"player_id": "p0", "fantasy_points_ppr": 2.0}
    write_raw_table(
        tmp_path / "seasonal_stats.parquet", "seasonal_stats", [mismatched_season_row]
    )
    with spark_settings(spark, LARGE_DATA_CONF), capture_stage_task_counts(
        spark
    ) as task_counts:
        assert query(spark, str(tmp_path)).count() == 80
    assert max(task_counts) >= 40


def test_per_season_snap_shares_do_not_recompute_id_counts(spark, frame):
    ids_df = frame(
        "pfr_id STRING, gsis_id STRING",
        *(("shared", f"p{n}") for n in range(150)),
        ("own", "p0"),
    )
    reports_df = frame(
        "pfr_player_id STRING, season INT, game_type STRING, offense_pct DOUBLE",
        ("shared", 2020, "REG", 0.5),
        ("own", 2020, "REG", 1.0),
        ("own", 2021, "REG", 0.25),
    )
    with spark_settings(spark, LARGE_DATA_CONF):
        season_df = feeds.snap_shares(reports_df, ids_df, in_parts=True).where(
            "season = 2020"
        )
        plan = get_physical_plan(season_df)
        shares = dict(season_df.select("player_id", "avg_snap_pct").collect())
    assert "_salt" in plan and "count(1)" not in plan
    assert shares == {f"p{n}": 0.5 if n else 0.75 for n in range(150)}


def test_both_model_tables_share_one_scan_of_snap_reports(views):
    for shared_df, standalone_df in zip(
        views.both_model_tables(),
        (views.base_model_table, views.model_table),
        strict=True,
    ):
        assert not any("snap_reports" in file for file in shared_df.inputFiles())
        assert_tables_equal(shared_df, standalone_df.toArrow())
