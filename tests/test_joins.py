"""Test that the dimension join matches a plain join and distributes skewed keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, get_physical_plan, collect_sorted_rows
from yardline.operators.joins import BROADCAST_ROWS, join_dimension
from yardline.session import spark_settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with spark_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        yield


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: a third of the join keys are 0, a third are null, and the rest are unique."""
    return spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 60_000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("dimension_rows", [None, 30_001])
def test_join_dimension_matches_plain_join(facts, dimension, how, dimension_rows):
    duplicate_key_df = dimension.union(dimension.filter("key = 0"))
    joined_df = join_dimension(
        facts, duplicate_key_df, ["key"], ["id"], how, dimension_rows
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(duplicate_key_df, "key", how)
    )


def test_join_keys_match_across_numeric_types(facts, dimension):
    int_key_df = dimension.withColumn("key", F.col("key").cast("int"))
    assert collect_sorted_rows(
        join_dimension(facts, int_key_df, ["key"], ["id"])
    ) == collect_sorted_rows(facts.join(int_key_df, "key", "left"))


def test_hot_and_null_keys_are_distributed_across_partitions(facts, dimension):
    def get_max_partition_size(joined_df):
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("size"), F.count("value")
        )
        return max(row.size for row in partition_sizes_df.collect())

    assert get_max_partition_size(facts.join(dimension, "key", "left")) >= 20_000
    assert (
        get_max_partition_size(join_dimension(facts, dimension, ["key"], ["id"]))
        < 5_000
    )


def test_join_is_salted_unless_dimension_can_be_broadcast(spark, facts, dimension):
    def is_salted(dimension_rows=None):
        plan = get_physical_plan(
            join_dimension(
                facts, dimension, ["key"], ["id"], dimension_rows=dimension_rows
            )
        )
        assert ("_salt" in plan) == ("SortMergeJoin" in plan)
        return "_salt" in plan

    assert is_salted() and is_salted(BROADCAST_ROWS + 1)
    assert not is_salted(BROADCAST_ROWS)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert not is_salted()
