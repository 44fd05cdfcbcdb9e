"""Test column profiling and data quality rules."""

import pytest

from tests.support import collect_sorted_rows
from yardline.operators import profile
from yardline.operators.rules import ANY_MATCHES, QualityRule, check_rules


@pytest.fixture
def table(frame):
    return frame(
        "name STRING, a INT, b DOUBLE",
        ("", 1, None),
        ("x", 2, None),
        ("x", 3, None),
        (None, 10, None),
    )


def test_coverage_reports_missing_columns_and_counts_empty_strings_as_non_null(table):
    assert collect_sorted_rows(
        profile.compute_column_coverage(table, ["name", "gone"])
    ) == [
        ("gone", False, None, None, None, None),
        ("name", True, 3, 0.75, 1, 0.25),
    ]


def test_null_profile_ranks_all_columns(table):
    assert collect_sorted_rows(profile.null_profile(table)) == [
        ("a", 0, 0.0, 3),
        ("b", 4, 1.0, 1),
        ("name", 1, 0.25, 2),
    ]
    assert collect_sorted_rows(profile.null_profile(table.limit(0))) == [
        ("a", 0, None, 1),
        ("b", 0, None, 2),
        ("name", 0, None, 3),
    ]


def test_all_null_column_sums_to_zero(table):
    assert collect_sorted_rows(profile.column_totals(table, ["a", "b"])) == [
        ("a", 4, 1.0, 16.0, 4.0, 1.0, 10.0),
        ("b", 4, 0.0, 0.0, None, None, None),
    ]


def test_describe_interpolates_quartiles_and_keeps_all_null_columns(table):
    a, b = collect_sorted_rows(profile.describe(table))
    assert a == pytest.approx(
        ("a", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0)
    )
    assert b == ("b", 0, *[None] * 7)


def test_sample_stddev_is_null_for_single_value(table):
    assert collect_sorted_rows(profile.describe(table.filter("a = 1").select("a"))) == [
        ("a", 1, 1.0, None, *[1.0] * 5)
    ]


def test_value_counts_skip_null(table):
    assert collect_sorted_rows(profile.value_counts(table, ["name"])) == [
        ("name", "", 1, 2),
        ("name", "x", 2, 1),
    ]


def test_histogram_includes_max_in_last_bin_and_pads_zero_width_range(frame):
    df = frame(
        "team STRING, x DOUBLE",
        ("a", 0.0),
        ("a", 1.0),
        ("a", 4.0),
        ("a", None),
        ("flat", 7.0),
        (None, 1.0),
    )
    assert collect_sorted_rows(profile.histogram(df, "team", "x", 4)) == [
        ("a", 0, 0.0, 1.0, 1, 3, 1.0),
        ("a", 1, 1.0, 2.0, 1, 3, 1.0),
        ("a", 2, 2.0, 3.0, 0, 3, 1.0),
        ("a", 3, 3.0, 4.0, 1, 3, 1.0),
        ("flat", 0, 6.5, 6.75, 0, 1, 7.0),
        ("flat", 1, 6.75, 7.0, 0, 1, 7.0),
        ("flat", 2, 7.0, 7.25, 1, 1, 7.0),
        ("flat", 3, 7.25, 7.5, 0, 1, 7.0),
    ]


def test_correlation_matrix_drops_nulls_pairwise(frame):
    df = frame(
        "x INT, y INT, z INT", (1, 3, None), (2, 2, None), (3, 1, None), (9, None, None)
    )
    matrix = {
        (a, b): (count, r)
        for a, b, count, r in profile.correlation_matrix(df, ["x", "y", "z"]).collect()
    }
    assert len(matrix) == 9
    assert matrix["x", "x"] == pytest.approx((4, 1.0))
    assert matrix["x", "y"] == matrix["y", "x"] == pytest.approx((3, -1.0))
    assert matrix["z", "x"] == (0, None)


RULES = [
    QualityRule("all_named", "name != ''"),
    QualityRule("any_named", "name != ''", ANY_MATCHES),
    QualityRule("small_when_named", "a < 5", among="name IS NOT NULL"),
    QualityRule("three_rows", passes="checked = 3"),
]


def test_every_rule_is_reported_and_nulls_do_not_match(table):
    assert collect_sorted_rows(check_rules(table, RULES)) == [
        ("all_named", 4, 2, False),
        ("any_named", 4, 2, True),
        ("small_when_named", 3, 3, True),
        ("three_rows", 4, 4, False),
    ]


def test_empty_table_passes_all_match_rule_and_fails_any_match_rule(table):
    assert collect_sorted_rows(check_rules(table.limit(0), RULES[:2])) == [
        ("all_named", 0, 0, True),
        ("any_named", 0, 0, False),
    ]


def test_missing_required_columns_are_logged_and_treated_as_null(table, caplog):
    results_df = check_rules(
        table.drop("name"), RULES[:1], required=["name", "a"], table="Roster"
    )
    assert collect_sorted_rows(results_df) == [("all_named", 4, 0, False)]
    assert caplog.messages == ["Roster lacks the required columns name."]


def test_describe_includes_every_numeric_column_for_empty_table(frame):
    summary_df = profile.describe(frame("name STRING, games INT, points DOUBLE"))
    assert collect_sorted_rows(summary_df) == [
        (name, 0, *[None] * 7) for name in ("games", "points")
    ]
