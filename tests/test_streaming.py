"""Tests that each streaming job matches its batch equivalent, regardless of arrival order."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.league import write_raw_table
from tests.support import (
    LARGE_DATA_CONF,
    assert_tables_equal,
    collect_sorted_rows,
    capture_stage_task_counts,
)
from yardline import session
from yardline.operators import joins
from yardline.plans import college, feeds, market
from yardline.sources.payloads import parse_objects, get_rejected_payloads
from yardline.sources.raw import RawTables, stream_raw
from yardline.streaming import feeds as streams


@pytest.fixture
def raw(spark, league):
    return RawTables(spark, league)


@pytest.fixture
def streamed(spark, league, tmp_path):
    """Return a function that streams a table in three randomized micro-batches and returns the output.

    The second batch fails after it is applied but before it is committed, so it is replayed on restart.
    """

    def run(table, make_job, *static_dfs):
        rows = pq.read_table(f"{league}/{table}.parquet").to_pylist()
        random.Random(4).shuffle(rows)
        for part in range(3):
            write_raw_table(tmp_path / f"inbox/{part}.parquet", table, rows[part::3])
        source = stream_raw(spark, str(tmp_path / "inbox"), table, files_per_batch=1)
        job = make_job(source, *static_dfs, str(tmp_path / "job"))

        def fail_before_commit(batch, batch_id):
            job.apply_batch(batch, batch_id)
            if batch_id == 1:
                raise OSError("stopped on purpose")

        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            streams.StreamJob(
                job.source, job.root, fail_before_commit, job.read
            ).catch_up()
        return job.catch_up()

    return run


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_weekly_stats_are_ingested_exactly_once(
    streamed, raw, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    expected = feeds.filter_regular_season(raw["weekly_stats"]).distinct()
    assert_tables_equal(
        streamed("weekly_stats", streams.build_weekly_ingest_job), expected.toArrow()
    )


def test_injury_seasons(streamed, raw):
    expected = feeds.injury_seasons(raw["injury_reports"])
    assert_tables_equal(
        streamed("injury_reports", streams.injury_seasons), expected.toArrow()
    )


def test_current_injury_status(streamed, raw):
    expected = feeds.get_latest_designations(
        feeds.extract_injury_designations(raw["injury_reports"])
    )
    assert_tables_equal(
        streamed("injury_reports", streams.build_injury_status_job), expected.toArrow()
    )


def test_snap_shares(streamed, raw):
    shares = streamed("snap_reports", streams.snap_shares, raw["player_ids"])
    assert_tables_equal(
        shares.drop("value_count"),
        feeds.snap_shares(raw["snap_reports"], raw["player_ids"]).toArrow(),
    )


def test_college_seasons_and_rejected_payloads(spark, streamed, raw, tmp_path):
    responses = college.parse_college_responses(raw["college_payloads"])
    assert_tables_equal(
        streamed("college_payloads", streams.college_seasons),
        college.seasons(responses).toArrow(),
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "job/rejects")).drop("batch")
    ) == collect_sorted_rows(get_rejected_payloads(responses))


def test_platform_players_and_rejected_payloads(spark, streamed, raw, tmp_path):
    responses = parse_objects(raw["player_payloads"])
    expected = market.get_latest_records(market.parse_player_records(responses))
    assert_tables_equal(
        streamed("player_payloads", streams.platform_players), expected.toArrow()
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "job/rejects")).drop("batch")
    ) == collect_sorted_rows(get_rejected_payloads(responses))


@pytest.mark.parametrize(
    ("table", "make_job"),
    [
        ("weekly_stats", streams.build_weekly_ingest_job),
        ("injury_reports", streams.injury_seasons),
    ],
)
def test_batches_without_valid_rows_produce_empty_table(
    spark, tmp_path, table, make_job
):
    for part in range(2):
        write_raw_table(
            tmp_path / f"inbox/{part}.parquet", table, [{"season": 2020, "week": 1}]
        )
    job = make_job(
        stream_raw(spark, str(tmp_path / "inbox"), table, files_per_batch=1),
        str(tmp_path / "job"),
    )
    assert job.catch_up().collect() == []


def test_running_job_ingests_files_of_any_age_and_ignores_stale_reports(
    spark, tmp_path
):
    def ingest_report(week, status):
        report = {"gsis_id": "a", "season": 2020, "week": week, "report_status": status}
        write_raw_table(tmp_path / "incoming.parquet", "injury_reports", [report])
        os.utime(tmp_path / "incoming.parquet", (10**9 / week,) * 2)
        (tmp_path / "incoming.parquet").rename(tmp_path / f"inbox/{week}.parquet")
        query.processAllAvailable()
        return collect_sorted_rows(job.read(), "week", "is_out")

    (tmp_path / "inbox").mkdir()
    source = stream_raw(spark, str(tmp_path / "inbox"), "injury_reports")
    job = streams.build_injury_status_job(source, str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    try:
        assert ingest_report(3, "Out") == [(3, True)]
        assert ingest_report(2, "Probable") == [(3, True)]
        assert ingest_report(4, None) == [(4, False)]
    finally:
        query.stop()


def test_json_parsing_parallelism_scales_with_payload_size(
    spark, league, raw, tmp_path, monkeypatch
):
    payloads = pq.read_table(f"{league}/college_payloads.parquet").to_pylist()
    write_raw_table(tmp_path / "inbox/all.parquet", "college_payloads", payloads)
    monkeypatch.setattr(
        streams,
        "JSON_BYTES_PER_TASK",
        sum(len(row["payload"] or "") for row in payloads) // 40,
    )
    job = streams.college_seasons(
        stream_raw(spark, str(tmp_path / "inbox"), "college_payloads"),
        str(tmp_path / "job"),
    )
    with capture_stage_task_counts(spark) as task_counts:
        actual = job.catch_up()
    assert max(task_counts) >= 40
    assert_tables_equal(
        actual,
        college.seasons(
            college.parse_college_responses(raw["college_payloads"])
        ).toArrow(),
    )


def test_weekly_ingest_parallelism_scales_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    rows = [
        {"player_id": f"p{i}", "season": 2020, "week": 1, "season_type": "REG"}
        for i in range(120)
    ]
    for part, batch in enumerate((rows[:80], rows[40:])):
        write_raw_table(tmp_path / f"inbox/{part}.parquet", "weekly_stats", batch)
        job = streams.build_weekly_ingest_job(
            stream_raw(spark, str(tmp_path / "inbox"), "weekly_stats"),
            str(tmp_path / "job"),
        )
        with session.spark_settings(spark, LARGE_DATA_CONF), capture_stage_task_counts(
            spark
        ) as task_counts:
            actual = job.catch_up()
        assert max(task_counts) >= 40
    assert collect_sorted_rows(actual, "player_id") == sorted(
        (row["player_id"],) for row in rows
    )
