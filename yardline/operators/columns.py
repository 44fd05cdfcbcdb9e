"""Column selection, coercion and reshaping helpers for DataFrames whose source schemas vary."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.numeric import to_indicator, parse_number
from yardline.session import log


def get_available_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, in the order requested."""
    existing_cols = set(df.columns)
    return [name for name in columns if name in existing_cols]


def get_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that are missing from ``df``."""
    existing_cols = set(df.columns)
    return [name for name in columns if name not in existing_cols]


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns, ignoring any that are missing."""
    return df.selectExpr(*(f"`{name}`" for name in get_available_columns(df, columns)))


def has_required_columns(
    step_name: str, df: DataFrame, required_cols: Iterable[str]
) -> bool:
    """Return whether ``df`` has the columns an optional step requires, logging a warning if not."""
    missing_cols = get_missing_columns(df, required_cols)
    if missing_cols:
        log.warning("Skipping %s: no column %s.", step_name, ", ".join(missing_cols))
    return not missing_cols


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark sorts NaN above all numbers and propagates it through sums."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to double where they exist. Unparseable values and NaN become null."""
    dtypes = dict(df.dtypes)
    cast_exprs = {
        name: (
            parse_number(F.col(name))
            if dtypes[name] == "string"
            else F.col(name).cast("double")
        )
        for name in get_available_columns(df, columns)
        if dtypes[name] != "double"
    }
    return replace_nan_with_null(df.withColumns(cast_exprs))


def coalesce_columns(
    df: DataFrame, target_col: str, source_cols: Sequence[str]
) -> DataFrame:
    """Replace the source columns with one holding their first non-null value, preserving column order."""
    available_cols = get_available_columns(df, source_cols)
    if not available_cols:
        return df
    output_cols = dict.fromkeys(
        target_col if name in available_cols else name for name in df.columns
    )
    return df.withColumn(target_col, F.coalesce(*available_cols)).select(*output_cols)


def one_hot_encode(
    df: DataFrame, column: str, values: Iterable[str], prefix: str
) -> DataFrame:
    """Add a 0/1 indicator column per value. Null and unlisted values are encoded as all zeros."""
    return df.withColumns(
        {
            f"{prefix}{value.lower()}": to_indicator(F.col(column) == value)
            for value in values
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns to long format: ``id_cols``, the column name in ``variable_col``, and ``value``."""
    numeric_df = df.selectExpr(
        *id_cols, *(f"CAST(`{column}` AS DOUBLE) AS `{column}`" for column in columns)
    )
    return numeric_df.unpivot(list(id_cols), None, variable_col, "value")
