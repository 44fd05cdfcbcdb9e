"""Tests for global ranking, top-k and top-k per group."""

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, get_physical_plan, collect_sorted_rows
from yardline.operators.ranking import top_k, top_k_per_group, with_rank
from yardline.session import spark_settings


@pytest.fixture
def scores(spark):
    """Return a DataFrame in which a third of the scores are tied."""
    score_expr = "IF(id % 3 = 0, 7, id * 37 % 101) AS score"
    return spark.range(3000, numPartitions=5).selectExpr(
        "id", "id % 4 AS team", score_expr
    )


def collect_ranked_ids(scores):
    return [
        row.id for row in sorted(scores.collect(), key=lambda row: (-row.score, row.id))
    ]


def test_ranks_are_consecutive_across_partitions(spark, scores):
    with spark_settings(spark, LARGE_DATA_CONF):
        ranked = with_rank(scores, [F.desc("score"), "id"], "rank")
        assert ranked.rdd.getNumPartitions() == 8
        assert collect_sorted_rows(ranked, "rank", "id") == list(
            enumerate(collect_ranked_ids(scores), start=1)
        )


def test_with_rank_handles_empty_input(scores):
    assert with_rank(scores.filter("id < 0"), ["id"], "rank").collect() == []


def test_top_k_avoids_global_sort(scores):
    top = top_k(scores, [F.desc("score"), "id"], 5, "place")
    assert "TakeOrderedAndProject" in get_physical_plan(top)
    assert collect_sorted_rows(top, "place", "id") == list(
        enumerate(collect_ranked_ids(scores)[:5], start=1)
    )


def test_top_k_per_group_limits_each_group_before_shuffle(scores):
    top = top_k_per_group(scores, ["team"], [F.desc("score"), "id"], 2, "place")
    assert "2, Partial" in get_physical_plan(top)
    ranked_ids = collect_ranked_ids(scores)
    expected = [
        player
        for team in range(4)
        for player in [player for player in ranked_ids if player % 4 == team][:2]
    ]
    assert [
        player for _, _, player in collect_sorted_rows(top, "team", "place", "id")
    ] == expected
