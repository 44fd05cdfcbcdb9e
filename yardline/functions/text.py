"""Column expressions for normalizing names, heights, IDs and lists."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardline.functions.numeric import parse_number

# Generational suffixes, in the order they are stripped from the end of a name.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")

_TRAILING_SUFFIXES_PATTERN = (
    "(?= )" + "".join(f"( {suffix})?" for suffix in reversed(NAME_SUFFIXES)) + r"\z"
)
_FEET_AND_INCHES_PATTERN = r"^ *([0-9]+) *- *([0-9]+) *\z"

# All uppercase characters whose lowercase form contains a letter in a-z. Translating only these
# avoids loading the full Unicode case tables, which takes seconds on each executor.
_UPPERCASE_LETTERS = (
    string.ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
_LOWERCASE_LETTERS = string.ascii_lowercase + "ik"


def name_key(name: Column) -> Column:
    """Normalize a name into a non-null join key that ignores case, punctuation, extra spaces and suffixes.

    Only a-z and single spaces are kept, so "D'Arcy  Vale Jr." becomes "darcy vale".
    """
    lowercased = F.translate(
        F.coalesce(name, F.lit("")), _UPPERCASE_LETTERS, _LOWERCASE_LETTERS
    )
    normalized = F.trim(
        F.regexp_replace(F.regexp_replace(lowercased, "[^a-z ]+", ""), "  +", " ")
    )
    return F.regexp_replace(normalized, _TRAILING_SUFFIXES_PATTERN, "")


def has_name_key(name: Column) -> Column:
    """Check whether ``name_key`` would be non-empty. This is much cheaper than computing the key."""
    return name.rlike(f"[a-z{_UPPERCASE_LETTERS}]")


def parse_height_inches(height: Column) -> Column:
    """Parse a feet-inches string ('6-3') or a plain number into inches, returning null for anything else."""
    feet, inches = (
        F.regexp_extract(height, _FEET_AND_INCHES_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return F.coalesce(feet * 12 + inches, parse_number(height))


def format_numeric_id(numeric_id: Column) -> Column:
    """Format the integer part of a numeric ID as a string, e.g. 12345.0 becomes '12345'."""
    return numeric_id.try_cast("double").try_cast("bigint").cast("string")


def contains_any(values: Column, search_values: Iterable[str]) -> Column:
    """Check whether an array contains any of ``search_values``, returning false for a null array."""
    return F.coalesce(
        F.arrays_overlap(values, F.lit(list(search_values))), F.lit(False)
    )


def join_list(values: Column) -> Column:
    """Join the non-null elements of an array into a comma-separated string."""
    return F.array_join(values, ",")


def split_list(text: Column) -> Column:
    """Split a comma-separated string into an array."""
    return F.split(text, ",")
