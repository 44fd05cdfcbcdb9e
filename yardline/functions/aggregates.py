"""Aggregate expressions that safely handle constant or very small groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values, avoiding the floating-point error of a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r over rows where both values are non-null, or null if either is constant over those rows."""
    both_not_null = x.isNotNull() & y.isNotNull()
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(
        has_multiple_values(F.when(both_not_null, x))
        & has_multiple_values(F.when(both_not_null, y)),
        r,
    )


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return row_count, mae, rmse and r2 aggregates over rows where both values are non-null.

    r2 is null for fewer than two rows. For constant actual values it is 1 if the fit is perfect, else 0.
    """
    error = predicted - actual
    label = F.when(predicted.isNotNull(), actual)
    mse = F.avg(error * error)
    r2 = F.when(
        has_multiple_values(label), 1.0 - F.try_divide(mse, F.var_pop(label))
    ).otherwise((mse == 0).cast("double"))
    return [
        F.count(error).alias("row_count"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.count(error) >= 2, r2).alias("r2"),
    ]
