"""Tests for reading raw tables and JSON responses. The malformed payloads are synthetic."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.league import write_raw_table
from tests.support import get_physical_plan, collect_sorted_rows
from yardline.plans import college, market
from yardline.sources.payloads import parse_arrays, parse_objects, get_rejected_payloads
from yardline.sources.raw import RawTables, get_distinct_seasons


def test_missing_columns_are_not_added_and_nan_becomes_null(spark, tmp_path):
    rows = [
        {"season": 2021, "offense_pct": float("nan")},
        {"season": 2020, "offense_pct": 0.5},
    ]
    write_raw_table(
        tmp_path / "snap_reports.parquet", "snap_reports", rows, without=("game_type",)
    )
    reports = RawTables(spark, tmp_path)["snap_reports"]
    assert "game_type" not in reports.columns
    assert collect_sorted_rows(reports, "season", "offense_pct") == [
        (2020, 0.5),
        (2021, None),
    ]
    assert get_distinct_seasons(reports) == [2020, 2021]


def test_casts_columns_to_schema_and_drops_unknown_columns(spark, tmp_path):
    data = {
        "targets": ["12", "7d"],
        "surprise": [1, 2],
        "season": [2020, 2021],
        "games": [16.0, float("nan")],
    }
    pq.write_table(pa.table(data), tmp_path / "seasonal_stats.parquet")
    seasons = RawTables(spark, tmp_path)["seasonal_stats"]
    assert seasons.dtypes == [
        ("season", "int"),
        ("games", "int"),
        ("targets", "double"),
    ]
    assert collect_sorted_rows(seasons) == [(2020, 16, 12.0), (2021, None, None)]


def test_reads_responses_from_individual_files(spark, tmp_path):
    files = {
        "college_payloads/college_season=2020/category=rushing/b.json": '[{"player": "Zoë"}]',
        "college_payloads/college_season=2021/category=passing/http_status=429/a.json": "slow down",
        "player_payloads/all.json": '{"7": {"fantasy_positions": ["QB"]},\n "8": {}}',
    }
    for mtime_offset, (name, text) in enumerate(files.items()):
        path = tmp_path / name
        path.parent.mkdir(parents=True)
        path.write_text(text, encoding="utf-8")
        os.utime(path, (1_700_000_000 + mtime_offset,) * 2)
    raw = RawTables(spark, tmp_path)
    assert collect_sorted_rows(raw["college_payloads"]) == [
        (
            1,
            2020,
            "rushing",
            200,
            datetime(2023, 11, 14, 22, 13, 20),
            '[{"player": "Zoë"}]',
        ),
        (2, 2021, "passing", 429, datetime(2023, 11, 14, 22, 13, 21), "slow down"),
    ]
    assert collect_sorted_rows(
        market.extract_unique_players(parse_objects(raw["player_payloads"])),
        "sleeper_id",
    ) == [("7",)]


def make_responses(frame, payloads):
    rows = [(payload_id, 200, text) for payload_id, text in enumerate(payloads)]
    return frame("payload_id INT, http_status INT, payload STRING", *rows)


def test_parse_arrays_requires_single_complete_array_of_objects(frame):
    malformed = [
        *(
            None,
            "",
            "null",
            "<html>",
            '{"a": "1"}',
            "[1]",
            '[null, {"a": "1"}]',
            '[[{"a": "1"}]]',
            "[{'a': '1'}]",
        ),
        *(
            '[{"a": "1"}',
            '[{"a": "1"},',
            '[{"a": "1"}, {"a',
            '[{"a": "1"}] x',
            '[{"a": "1"}]]',
            "[],[]",
            "[][]",
        ),
        *(
            '[{"a": "1"}]],"x":[2',
            '[{"a": "1"}],[{"a": "2"}]]',
            '[{"a": "1',
            '[{"a": ',
            '[{"a": "1"}],',
        ),
    ]
    parsed = parse_arrays(
        make_responses(frame, [' [{"a": "\\u00e9", "b": 2}, {}]\n', "[]", *malformed]),
        "a STRING",
    )
    valid = [(None, [("é",), (None,)]), (None, [])]
    assert [(row.problem, row.body) for row in parsed.collect()] == valid + [
        ("unreadable", None)
    ] * len(malformed)


def test_parse_objects_rejects_truncated_json(frame):
    payload = '{"1": {"name": "a]}", "list": [1, 2]}, "2": 3.5, "3": "x"}'
    parsed = parse_objects(
        make_responses(frame, [payload[:size] for size in range(len(payload) + 1)])
    )
    assert collect_sorted_rows(parsed.filter("body IS NOT NULL"), "payload_id") == [
        (len(payload),)
    ]
    assert get_rejected_payloads(parsed).count() == len(payload)


def test_parse_objects_rejects_json_envelope_injection(frame):
    crafted = [
        '{"a":1}],"x":[2',
        '{"a":1}],"bodies":[{"b":2}',
        '{"a":1},{"secret":""}]',
        '{"a":1}]',
        "[]",
        '[{"a":1}]',
    ]
    assert collect_sorted_rows(
        parse_objects(make_responses(frame, crafted)), "problem", "body"
    ) == [("unreadable", None)] * len(crafted)


def test_error_or_null_http_status_is_rejected_regardless_of_payload(frame):
    parsed = parse_objects(
        frame(
            "http_status INT, payload STRING",
            (500, '{"a": 1}'),
            (None, "{}"),
            (200, "{}"),
        )
    )
    assert collect_sorted_rows(get_rejected_payloads(parsed)) == [
        (None, "failed"),
        (500, "failed"),
    ]
    assert parsed.filter("body IS NOT NULL").count() == 1


def test_each_payload_is_parsed_once(spark, league):
    raw = RawTables(spark, league)
    assert (
        get_physical_plan(
            college.seasons(college.parse_college_responses(raw["college_payloads"]))
        ).count("from_json(")
        == 1
    )
    assert (
        get_physical_plan(
            market.extract_stat_values(parse_objects(raw["stats_payloads"]))
        ).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(
    ("file_rows", "is_shuffled"),
    [([40], True), ([10] * 4, False), ([400, 1, 1, 1, 1], True)],
)
def test_responses_are_shuffled_only_when_files_are_too_few_or_skewed(
    spark, tmp_path, monkeypatch, file_rows, is_shuffled
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    for count in file_rows:
        df = spark.range(count, numPartitions=1).selectExpr(
            "id AS payload_id", "sha2(string(id), 512) AS payload"
        )
        df.write.mode("append").parquet(str(tmp_path / "college_payloads.parquet"))
    payloads = RawTables(spark, str(tmp_path))["college_payloads"]
    assert ("Exchange" in get_physical_plan(payloads)) == is_shuffled
    assert payloads.count() == sum(file_rows)
