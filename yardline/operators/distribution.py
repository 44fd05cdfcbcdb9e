"""Moments and exact quantiles for groups that are too large for one task.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module
instead counts values in buckets about one percent wide to locate the bucket containing each target
rank. Only that bucket is refined, by splitting it into thousands of sub-buckets until it is small
enough to sort. Two passes are typical, and each extra pass supports thousands of times more rows.
Every pass is a count aggregation that shuffles bucket statistics, never raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.joins import join_dimension
from yardline.session import materialize

# Maximum bucket size to sort directly, and the number of sub-buckets a larger bucket is split into.
MAX_SORTED_VALUES = 100_000
_NUM_SUB_BUCKETS = 4096

# Initial buckets are log-scaled on either side of 0, so they need no prior statistics about the data.
_MAGNITUDE = "signum(_value) * (coalesce(rint(ln(abs(_value)) * 100), 0) + 100000)"

_IS_UNRESOLVED = "coalesce(_low < _high, false)"
_BUCKET_AGGREGATES = (
    "count(_value) AS _size",
    "min(_value) AS _low",
    "max(_value) AS _high",
)
_GROUP_STAT_COLUMNS = (
    "row_count",
    "value_count",
    "mean_value",
    "variance",
    "min_value",
    "max_value",
)

# Weighted quantiles use this many hash shards per group and equal-weight buckets per shard.
_HANDS, _STEPS = 256, 1000


def compute_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    max_sorted: int = MAX_SORTED_VALUES,
    pools: DataFrame | None = None,
) -> DataFrame:
    """Compute row_count, value_count, mean_value, variance, min_value, max_value and the named
    quantiles of ``column`` for each non-null group.

    Null values are ignored, and the variance is the population variance. Quantile q is linearly
    interpolated at position q * (n - 1) of the sorted values. ``df`` is scanned more than once,
    so it should be materialized.

    For overlapping groups, ``pools`` maps values of the first grouping column to values of the ``part`` column
    of ``df``. Each part is then aggregated once, and its buckets are merged into every pool that contains it.
    """
    input_keys = list(group_cols) if pools is None else ["part", *group_cols[1:]]
    values_df = df.selectExpr(*input_keys, f"double(`{column}`) AS _value").dropna(
        subset=input_keys
    )
    values_df = values_df.withColumn("_magnitude", F.expr(_MAGNITUDE))
    positions = {name: f"({q}D * (value_count - 1))" for name, q in quantiles.items()}
    ranks = [
        f"{round_func}({position})"
        for position in positions.values()
        for round_func in ("floor", "ceil")
    ]
    targets = _find_target_buckets(
        _build_initial_buckets(values_df, group_cols, pools), group_cols, ranks
    )
    while True:
        targets = materialize(targets)
        pending = (
            targets.filter(_IS_UNRESOLVED)
            if pools is None
            else targets.filter(_IS_UNRESOLVED).join(pools, group_cols[0])
        )
        pending_count, oversized_count = pending.selectExpr(
            "count(*)", f"count_if(_size > {max_sorted})"
        ).first()
        refined = _refine_buckets(
            values_df, group_cols, pending, pending_count, max_sorted
        )
        targets = targets.filter(f"NOT {_IS_UNRESOLVED}").union(
            refined.select(*targets.columns)
        )
        if not oversized_count:
            break

    def build_quantile_sql(position: str) -> str:
        lower, upper = (
            f"max(IF(_rank = {round_func}({position}), _low, NULL))"
            for round_func in ("floor", "ceil")
        )
        interpolated = f"{lower} * (ceil({position}) - {position}) + {upper} * ({position} - floor({position}))"
        missing_rank_check = "IF(value_count > 0, raise_error('The values changed between two passes.'), NULL)"
        return f"coalesce(IF({lower} = {upper}, {lower}, {interpolated}), {missing_rank_check})"

    quantile_exprs = [
        F.expr(build_quantile_sql(position)).alias(name)
        for name, position in positions.items()
    ]
    return targets.groupBy(*group_cols, *_GROUP_STAT_COLUMNS).agg(*quantile_exprs)


def compute_weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count`` and quantiles weighted by ``count`` for each group, with a rank error within 0.1%.

    A group's distinct values are hashed into shards. Each shard is summarized by the minimum value
    of each of its equal-weight buckets, and only those summaries are merged.
    """
    counts_df = df.groupBy(*group_cols, column).agg(F.sum("count").alias("count"))
    sharded_df = counts_df.withColumn(
        "_hand", F.pmod(F.xxhash64(column), F.lit(_HANDS))
    )

    def build_cdf_sql(partition_cols: Sequence[str]) -> str:
        window = f"PARTITION BY {', '.join(partition_cols)}"
        return f"sum(count) OVER ({window} ORDER BY `{column}`) / sum(count) OVER ({window})"

    bucketed_df = sharded_df.withColumn(
        "_step", F.expr(f"ceil({_STEPS} * {build_cdf_sql([*group_cols, '_hand'])})")
    )
    summary_df = bucketed_df.groupBy(*group_cols, "_hand", "_step").agg(
        F.min(column).alias(column), F.sum("count").alias("count")
    )
    quantile_exprs = (
        F.min(F.when(F.col("_share") >= q, F.col(column))).alias(name)
        for name, q in quantiles.items()
    )
    cdf_df = summary_df.withColumn("_share", F.expr(build_cdf_sql(group_cols)))
    return cdf_df.groupBy(*group_cols).agg(
        F.sum("count").alias("value_count"), *quantile_exprs
    )


def _build_initial_buckets(
    df: DataFrame, group_cols: Sequence[str], pools: DataFrame | None
) -> DataFrame:
    moments = (
        "count(*) AS _rows",
        "avg(_value) AS _mean",
        "var_pop(_value) AS _variance",
    )
    buckets_df = df.groupBy(*df.drop("_value").columns).agg(
        *map(F.expr, _BUCKET_AGGREGATES + moments)
    )
    if pools is None:
        return buckets_df
    bucket_window = f"OVER (PARTITION BY {', '.join(group_cols)}, _magnitude)"
    pooled_mean = F.expr(
        f"try_divide(sum(_size * _mean) {bucket_window}, sum(_size) {bucket_window})"
    )
    totals = (
        "sum(_size) AS _size",
        "min(_low) AS _low",
        "max(_high) AS _high",
        "sum(_rows) AS _rows",
    )
    variance = "try_divide(sum(_size * (_variance + pow(_mean - _pooled, 2))), sum(_size)) AS _variance"
    pooled_df = buckets_df.join(pools, "part").withColumn("_pooled", pooled_mean)
    return pooled_df.groupBy(*group_cols, "_magnitude").agg(
        *map(F.expr, (*totals, "max(_pooled) AS _mean", variance))
    )


def _find_target_buckets(
    buckets_df: DataFrame, group_cols: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Return the bucket containing each target rank of each group, along with the group's statistics.

    A bucket has ``_size`` values from ``_low`` to ``_high``; ``_skip`` is the target's offset within it.
    """
    window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    return (
        buckets_df.selectExpr(
            "*",
            f"sum(_rows) {window} AS row_count",
            f"sum(_size) {window} AS value_count",
            f"sum(_size * _mean) {window} / sum(_size) {window} AS mean_value",
            f"min(_low) {window} AS min_value",
            f"max(_high) {window} AS max_value",
            f"{_preceding_count_sql(group_cols)} AS _before",
        )
        .selectExpr(
            "*",
            f"sum(_size * (_variance + pow(_mean - mean_value, 2))) {window} / value_count AS variance",
        )
        .selectExpr("*", f"explode(array_distinct(array({', '.join(ranks)}))) AS _rank")
        .selectExpr(
            *group_cols,
            *_GROUP_STAT_COLUMNS,
            "_magnitude",
            "_rank",
            "_rank - _before AS _skip",
            "_size",
            "_low",
            "_high",
        )
        .filter("value_count = 0 OR _skip BETWEEN 0 AND _size - 1")
    )


def _refine_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    targets: DataFrame,
    target_count: int,
    max_sorted: int,
) -> DataFrame:
    """Narrow each unresolved bucket to the sub-bucket containing its rank. Small buckets split by distinct value."""
    sub_bucket = f"IF(_size <= {max_sorted}, _value, rint((_value - _low) / (_high - _low) * {_NUM_SUB_BUCKETS}))"
    return (
        join_dimension(
            df,
            targets,
            df.drop("_value").columns,
            ["_value"],
            "inner",
            dimension_rows=target_count,
        )
        .filter("_value BETWEEN _low AND _high")
        .groupBy(
            *group_cols,
            *_GROUP_STAT_COLUMNS,
            "_magnitude",
            "_rank",
            "_skip",
            F.expr(sub_bucket),
        )
        .agg(*map(F.expr, _BUCKET_AGGREGATES))
        .withColumn(
            "_skip", F.expr(f"_skip - {_preceding_count_sql([*group_cols, '_rank'])}")
        )
        .filter("_skip BETWEEN 0 AND _size - 1")
    )


def _preceding_count_sql(partition_cols: Sequence[str]) -> str:
    return f"(sum(_size) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY _low) - _size)"
