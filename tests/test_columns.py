"""Tests for column operators and deduplication by key."""

from tests.support import get_physical_plan, collect_sorted_rows
from yardline.operators import columns
from yardline.operators.dedup import first_per_key, last_per_key


def test_select_available_preserves_requested_order(frame):
    assert columns.select_available(
        frame("a INT, b INT, c INT"), ["c", "x", "a"]
    ).columns == ["c", "a"]


def test_has_required_columns_warns_on_missing_column(frame, caplog):
    assert columns.has_required_columns("ages", frame("a INT"), ["a"])
    assert not columns.has_required_columns("ages", frame("a INT"), ["a", "birth_date"])
    assert caplog.messages == ["Skipping ages: no column birth_date."]


def test_coerce_numeric_converts_invalid_values_to_null(frame):
    schema = "text STRING, whole INT, real DOUBLE, name STRING"
    df = frame(schema, ("850", 3, float("nan"), "7d"), ("7d", None, 1.5, "1"))
    coerced = columns.coerce_numeric(df, ["text", "whole", "real", "absent"])
    assert [dtype for _, dtype in coerced.dtypes] == [
        "double",
        "double",
        "double",
        "string",
    ]
    assert collect_sorted_rows(coerced) == [
        (None, None, 1.5, "1"),
        (850.0, 3.0, None, "7d"),
    ]


def test_coalesce_columns_prefers_first_source_and_preserves_position(frame):
    df = frame("x INT, y INT, after INT", (1, 2, 0), (3, None, 0))
    coalesced = columns.coalesce_columns(df, "value", ["y", "x"])
    assert (coalesced.columns, collect_sorted_rows(coalesced)) == (
        ["value", "after"],
        [(2, 0), (3, 0)],
    )
    assert columns.coalesce_columns(df.drop("y"), "value", ["y", "x"]).columns == [
        "value",
        "after",
    ]
    assert columns.coalesce_columns(df, "value", ["absent"]).columns == df.columns


def test_one_hot_encode_returns_zeros_for_null_and_unknown_values(frame):
    encoded = columns.one_hot_encode(
        frame("position STRING", "WR", "K", None), "position", ["QB", "WR"], "pos_"
    )
    assert collect_sorted_rows(encoded, "position", "pos_qb", "pos_wr") == [
        (None, 0, 0),
        ("K", 0, 0),
        ("WR", 0, 1),
    ]


def test_union_by_name_aligns_columns_and_keeps_duplicates(frame):
    unioned = columns.union_by_name(
        [
            frame("a INT, b INT", (1, 2)),
            frame("b INT, a INT", (2, 1)),
            frame("c INT", 3),
        ]
    )
    assert collect_sorted_rows(unioned, "a", "b", "c") == [
        (None, None, 3),
        (1, 2, None),
        (1, 2, None),
    ]


def test_dedup_keeps_one_whole_row_per_key_and_breaks_ties(frame):
    df = frame(
        "note STRING, key INT, at INT",
        ("b", 1, 5),
        ("a", 1, 5),
        (None, 1, 2),
        ("z", 1, 2),
        ("only", 2, None),
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["at"])) == [
        (None, 1, 2),
        ("only", 2, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["at"])) == [
        ("b", 1, 5),
        ("only", 2, None),
    ]


def test_dedup_uses_partial_aggregation_before_shuffle(spark):
    assert "partial_min" in get_physical_plan(
        first_per_key(spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"])
    )
