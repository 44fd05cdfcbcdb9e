"""Column expressions for parsing, cleaning and rounding numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal with optional sign, exponent and surrounding spaces, and the stricter JSON number format.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_number(text: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse ``text`` as a double, returning null if invalid. A plain cast would accept '7d' and 'NaN'."""
    return F.when(text.rlike(pattern), text.try_cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round in double arithmetic, as NumPy does: scale, round ties to even, scale back."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return F.coalesce(value, F.lit(0))
