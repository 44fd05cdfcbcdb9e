"""Tests for connected components against a brute-force set-merging implementation."""

import random
from itertools import pairwise

import pytest

from tests.support import LARGE_DATA_CONF, capture_broadcast_sizes
from yardline.operators import joins
from yardline.operators.components import connected_components
from yardline.session import spark_settings

_rng = random.Random(5)
GRAPHS = {
    "long chain": list(pairwise(range(300))),
    "shuffled chain": list(pairwise(_rng.sample(range(1000), 200))),
    "sparse": [(_rng.randrange(400), _rng.randrange(400)) for _ in range(250)],
    "hub with the highest id": [(9999, leaf) for leaf in range(1500)],
    "only loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "empty": [],
}


def brute_force_components(edges):
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return {
        node: min_id
        for group in groups
        for min_id in [min(group)]
        for node in group - {min_id}
    }


@pytest.mark.parametrize("name", GRAPHS)
def test_maps_nodes_to_min_id_in_component(frame, name):
    actual = connected_components(
        frame("a BIGINT, b BIGINT", *GRAPHS[name]), "a", "b"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_components(GRAPHS[name]).items()
    )


def test_matches_brute_force_when_graph_exceeds_broadcast_threshold(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    edges = GRAPHS["hub with the highest id"] + [(2000, 2001), (2002, 2001)]
    with spark_settings(spark, LARGE_DATA_CONF):
        actual = connected_components(
            frame("a BIGINT, b BIGINT", *edges), "a", "b"
        ).collect()
    assert dict(actual) == brute_force_components(edges)


def test_large_edge_sets_are_not_broadcast(spark):
    chain_edges = (
        spark.range(90_000).filter("id % 3 > 0").selectExpr("id AS a", "id - 1 AS b")
    )
    with capture_broadcast_sizes() as sizes:
        actual = connected_components(chain_edges, "a", "b")
    assert (
        actual.count() == actual.filter("component = node - node % 3").count() == 60_000
    )
    assert max(sizes) < 1000


def test_plan_size_estimate_stays_bounded_across_iterations(spark, frame, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with spark_settings(spark, LARGE_DATA_CONF):
        actual = connected_components(
            frame("a BIGINT, b BIGINT", *pairwise(range(5))), "a", "b"
        )
    assert dict(actual.collect()) == dict.fromkeys(range(1, 5), 0)
    assert actual._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000
