"""Tests for exact quantiles and moments against NumPy."""

import numpy as np
import pytest

from tests.support import LARGE_DATA_CONF, get_physical_plan, collect_sorted_rows
from yardline.operators import joins
from yardline.operators.distribution import (
    MAX_SORTED_VALUES,
    compute_weighted_quantiles,
    compute_distribution,
)
from yardline.session import spark_settings

QUANTILES = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "greatest": 1.0}

_rng = np.random.default_rng(3)
GROUPS = {
    "around zero": _rng.normal(0, 5, 2001),
    "many magnitudes": _rng.lognormal(0, 40, 1000),
    "one slice": 1000 + _rng.random(6000) / 1000,
    "one slice with a far end": np.append(1000 + _rng.random(500) / 1e7, 1001),
    "mostly ties": np.append(np.zeros(700), _rng.integers(1, 4, 700)),
    "even count": np.array([1.0, 2.0, 3.0, 10.0]),
    "constant": np.full(9, 0.1),
    "single": np.array([-4.5]),
}


@pytest.fixture
def values(frame):
    rows = [
        (group, float(value)) for group, samples in GROUPS.items() for value in samples
    ]
    rows_with_nulls = [("single", None), ("empty", None), (None, 1.0)]
    return frame("name STRING, x DOUBLE", *rows, *rows_with_nulls).repartition(5)


def assert_matches_numpy(summary):
    actual = {row.name: row for row in summary.collect()}
    assert set(actual) == {*GROUPS, "empty"}
    for group, samples in GROUPS.items():
        row = actual[group]
        expected = np.quantile(samples, list(QUANTILES.values()))
        assert [row[name] for name in QUANTILES] == pytest.approx(
            expected, rel=1e-13, abs=0
        )
        assert (row.value_count, row.min_value, row.max_value) == (
            len(samples),
            samples.min(),
            samples.max(),
        )
        assert (row.mean_value, row.variance) == pytest.approx(
            (samples.mean(), samples.var())
        )
    assert tuple(actual["empty"]) == ("empty", 1, 0, *[None] * 9)
    assert actual["single"].row_count == 2


@pytest.mark.parametrize("max_sorted", [MAX_SORTED_VALUES, 3])
def test_quantiles_are_exact_regardless_of_sort_limit(values, max_sorted):
    assert_matches_numpy(
        compute_distribution(values, ["name"], "x", QUANTILES, max_sorted)
    )


def test_matches_numpy_when_groups_exceed_broadcast_threshold(
    spark, values, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with spark_settings(spark, LARGE_DATA_CONF):
        assert_matches_numpy(compute_distribution(values, ["name"], "x", QUANTILES))


def test_quantiles_handle_infinite_values(frame):
    df = frame(
        "name STRING, x DOUBLE",
        *(("a", value) for value in (-np.inf, -0.0, 0.0, 3.0, np.inf, np.inf)),
    )
    assert collect_sorted_rows(
        compute_distribution(df, ["name"], "x", QUANTILES), "least", "p50", "greatest"
    ) == [(-np.inf, 1.5, np.inf)]


def test_aggregates_do_not_buffer_group_values(values):
    assert "ObjectHashAggregate" not in get_physical_plan(
        compute_distribution(values, ["name"], "x", QUANTILES)
    )


def test_weighted_quantiles_handle_skewed_weights(spark):
    value_counts = spark.range(400_000).selectExpr(
        "1 AS key", "double(id) AS value", "IF(id = 150000, 200001, 1) AS count"
    )
    (actual,) = compute_weighted_quantiles(
        value_counts, ["key"], "value", {"low": 0.1, "inside": 0.5, "high": 0.75}
    ).collect()
    assert (actual.value_count, actual.inside) == (600_000, 150_000)
    assert (actual.low, actual.high) == pytest.approx((60_000, 250_000), abs=600)
