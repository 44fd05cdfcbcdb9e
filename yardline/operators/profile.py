"""Column profiling. Every summary uses partial aggregation, so only aggregates are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from yardline.functions.aggregates import correlation
from yardline.functions.numeric import zero_if_null
from yardline.operators.columns import unpivot_numeric
from yardline.operators.distribution import compute_distribution
from yardline.operators.joins import join_dimension
from yardline.operators.ranking import top_k
from yardline.session import materialize, create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_agg_sql: Callable[[str], str]
) -> DataFrame:
    """Aggregate every column in one pass. ``build_agg_sql`` returns the aliased SQL aggregates for a column."""
    structs = ", ".join(
        f"struct('{name}' AS column_name, {build_agg_sql(name)})" for name in columns
    )
    return df.selectExpr(f"array({structs}) AS entries").selectExpr("inline(entries)")


def compute_column_coverage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report whether each column exists, with the count and fraction of its non-null and null values.

    Counts and fractions are null for a missing column. Fractions are also null for an empty table.
    """
    existing_cols = set(df.columns)

    def build_agg_sql(name: str) -> str:
        non_null_count = f"count(`{name}`)" if name in existing_cols else "bigint(NULL)"
        return f"{name in existing_cols} AS present, count(*) AS row_count, {non_null_count} AS filled_count"

    return _aggregate_per_column(df, columns, build_agg_sql).selectExpr(
        "column_name",
        "present",
        "filled_count",
        "try_divide(filled_count, row_count) AS filled_share",
        "row_count - filled_count AS null_count",
        "try_divide(row_count - filled_count, row_count) AS null_share",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Rank all columns by descending null count."""
    null_counts_df = compute_column_coverage(df, df.columns).select(
        "column_name", "null_count", "null_share"
    )
    return top_k(
        null_counts_df,
        [F.desc("null_count"), "column_name"],
        len(df.columns),
        "null_rank",
    )


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row count and non-null fraction, plus sum, mean, min and max for numeric columns."""
    numeric_cols = set(get_numeric_columns(df))

    def build_agg_sql(name: str) -> str:
        value = f"double(`{name}`)" if name in numeric_cols else "double(NULL)"
        return f"""count(*) AS row_count, try_divide(count(`{name}`), count(*)) AS filled_share,
            coalesce(sum({value}), 0) AS total, avg({value}) AS mean_value,
            min({value}) AS min_value, max({value}) AS max_value"""

    return _aggregate_per_column(df, columns, build_agg_sql)


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column, even for empty input."""
    columns = get_numeric_columns(df)
    names_df = create_small_df(df.sparkSession, zip(columns), "column_name STRING")
    stats_df = compute_distribution(
        unpivot_numeric(df, columns, "column_name"), ["column_name"], "value", QUARTILES
    )
    summary_df = names_df.join(F.broadcast(stats_df), "column_name", "left").fillna(
        0, ["value_count"]
    )
    stddev_expr = (
        "sqrt(try_divide(variance * value_count, value_count - 1)) AS std_value"
    )
    return summary_df.selectExpr(
        "column_name",
        "value_count",
        "mean_value",
        stddev_expr,
        "min_value",
        *QUARTILES,
        "max_value",
    )


def value_counts(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count rows per non-null value of each categorical column, ranked by frequency within the column."""
    strings_df = df.selectExpr(
        *(f"string(`{name}`) AS `{name}`" for name in dimensions)
    )
    unpivoted_df = strings_df.unpivot([], None, "dimension", "dimension_value").dropna()
    counts_df = unpivoted_df.groupBy("dimension", "dimension_value").agg(
        F.count("*").alias("row_count")
    )
    window = Window.partitionBy("dimension").orderBy(
        F.desc("row_count"), "dimension_value"
    )
    return counts_df.withColumn("count_rank", F.row_number().over(window))


def histogram(df: DataFrame, group_col: str, column: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram from each group's min to max, with the group's count and exact median.

    The last bin includes its upper edge, and empty bins have a count of 0. A constant group uses a
    range of width 1 centred on its value.
    """
    values_df = materialize(df.select(group_col, F.col(column).alias("value")).dropna())
    padding = "IF(min_value = max_value, 0.5D, 0D)"
    stats_df = compute_distribution(values_df, [group_col], "value", {"median": 0.5})
    ranges = materialize(
        stats_df.selectExpr(
            "*", f"min_value - {padding} AS low", f"max_value + {padding} AS high"
        )
    )
    counts_df = (
        join_dimension(
            values_df,
            ranges.select(group_col, "low", "high"),
            [group_col],
            ["value"],
            "inner",
            dimension_rows=ranges.count(),
        )
        .groupBy(
            group_col,
            F.expr(
                f"int(least(floor((value - low) / (high - low) * {bins}), {bins - 1})) AS bin"
            ),
        )
        .count()
    )
    all_bins_df = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return all_bins_df.join(counts_df, [group_col, "bin"], "left").selectExpr(
        group_col,
        "bin",
        f"low + bin * (high - low) / {bins} AS bin_low",
        f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
        "coalesce(count, 0) AS bin_count",
        f"value_count AS {group_col}_count",
        f"median AS {group_col}_median",
    )


def group_correlation(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute the number of non-null pairs and their Pearson correlation for each non-null group."""
    agg_exprs = F.regr_count(y, x).alias("pair_count"), correlation(
        F.col(x), F.col(y)
    ).alias("correlation")
    return (
        df.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .filter("pair_count > 0")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, with the correlation over rows where both are non-null."""
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{i}, double(`{a}`), double(`{b}`)" for i, (a, b) in enumerate(pairs)
    )
    corr_df = group_correlation(
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (cell, x, y)"),
        ["cell"],
        "x",
        "y",
    )
    ordered_pairs = [
        f"({i}, '{a}', '{b}')"
        for i, pair in enumerate(pairs)
        for a, b in sorted({pair, pair[::-1]})
    ]
    pairs_df = df.sparkSession.sql(
        f"VALUES {', '.join(ordered_pairs)} AS grid(cell, column_a, column_b)"
    )
    pair_count = zero_if_null("pair_count").alias("pair_count")
    return pairs_df.join(corr_df, "cell", "left").select(
        "column_a", "column_b", pair_count, "correlation"
    )
