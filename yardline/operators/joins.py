"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.session import get_shuffle_partitions

# A narrow table is explicitly broadcast only if its row count is known and within this limit.
BROADCAST_ROWS = 500_000

# Spark bases auto-broadcast on compressed size. These settings limit broadcasting to explicit hints.
DISABLE_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# Hot keys are split into salt buckets no larger than one task's share of the rows divided by this number.
SALT_BUCKETS_PER_TASK = 4
# Keys with at most this many rows are not worth salting.
FEW_ROWS = 100


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    dimension_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left or inner equi-join ``facts``, whose join keys may be skewed or null, to ``dimension``.

    The dimension is broadcast if it is small according to ``dimension_rows`` or Spark's auto-broadcast
    threshold. Otherwise the join is salted using ``spread_by``, columns that distinguish rows with
    the same key. Detecting hot keys requires a scan of the facts unless the caller provides
    ``key_counts``: the join keys with a ``count`` of their fact rows, which may be approximate.
    """
    if dimension_rows is not None and dimension_rows <= BROADCAST_ROWS:
        return facts.join(F.broadcast(dimension), list(on), how)
    if _is_auto_broadcastable(dimension):
        return facts.join(dimension, list(on), how)
    counts_df = facts.groupBy(*on).count() if key_counts is None else key_counts
    return salted_join(facts, dimension, on, spread_by, how, counts_df)


def _is_auto_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Join by salting the hot keys in ``key_counts``, replicating dimension rows only for those keys.

    With n salt buckets in total, only the n most frequent keys can exceed one bucket, and they share
    at most 2n salts. Adaptive query execution cannot do this because it does not split a skewed join
    whose other side comes directly from an aggregate. The salt is a deterministic hash, so a retried
    task sends every row to the same partition.
    """
    dtypes = dict(facts.dtypes)
    bucket_count = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    key_hash = f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in on)}) AS _key_hash"
    hot_keys = F.broadcast(
        key_counts.filter(f"count > {FEW_ROWS}")
        .selectExpr(key_hash, "count")
        .orderBy(F.desc("count"), "_key_hash")
        .limit(bucket_count)
        .groupBy("_key_hash")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "collect_list(struct(_key_hash, count)) AS frequent", "sum(count) AS total"
        )
        .selectExpr("inline(frequent)", "total")
        .selectExpr("_key_hash", f"ceil(count * {bucket_count} / total) AS _salts")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.selectExpr("*", key_hash).join(hot_keys, "_key_hash", "left")
        return joined_df.selectExpr(
            "* EXCEPT (_key_hash, _salts)", f"{salt_expr} AS _salt"
        )

    salted_facts = add_salt(
        facts, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1))"
    )
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_dimension, [*on, "_salt"], how).drop("_salt")
