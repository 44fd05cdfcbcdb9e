"""Deduplication to one row per key.

Uses an aggregate instead of a window: partial aggregation emits one row per key from each task,
so a hot key costs no more to shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, breaking ties on the other columns. Nulls sort first."""
    return _select_row_per_key("min", df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, breaking ties on the other columns. Nulls sort first."""
    return _select_row_per_key("max", df, keys, order_by)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    fields = ", ".join(
        f"`{name}`"
        for name in dict.fromkeys([*order_by, *df.columns])
        if name not in keys
    )
    deduped_df = df.groupBy(*keys).agg(F.expr(f"{agg_func}(struct({fields})) AS _row"))
    return deduped_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns)
    )
