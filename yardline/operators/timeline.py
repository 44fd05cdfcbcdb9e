"""Per-entity lag, lead and window aggregates for panel data."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


class EntityWindow:
    """Window expressions over a table with one row per entity and period.

    That grain bounds each window partition by the number of periods, so no entity can be a hot key.
    All expressions share one shuffle and one sort.
    """

    def __init__(self, entity_col: str, period_col: str):
        self._window = Window.partitionBy(entity_col).orderBy(period_col)

    def is_first(self) -> Column:
        """Return whether the current row is the entity's earliest."""
        return F.row_number().over(self._window) == 1

    def previous(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row, regardless of gaps between periods."""
        return F.lag(column, offset).over(self._window)

    def following(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row, regardless of gaps between periods."""
        return F.lead(column, offset).over(self._window)

    def earlier_mean(self, column: Column | str) -> Column:
        """Return the mean of the non-null values in all preceding rows."""
        return F.avg(column).over(
            self._window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def sum_ahead(self, column: Column | str, periods: int) -> Column:
        """Return the sum over the next ``periods`` calendar periods, excluding the current one."""
        return F.sum(column).over(self._window.rangeBetween(1, periods))
