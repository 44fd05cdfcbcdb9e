"""Column expressions for player age and age-based discounting of future value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardline.functions.numeric import round_half_even

# Age is calculated as of 1 September, the start of the season.
SEASON_START_MONTH, SEASON_START_DAY = 9, 1
DAYS_PER_YEAR = 365.25

# Future points are discounted at this rate for each year above the prime age.
PRIME_AGE = 22
DISCOUNT_RATE = 0.04

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def age_at_season(birth_date: Column, season: Column) -> Column:
    """Return age in years at season start, to one decimal, or null if the birth date is not a valid YYYY-MM-DD date."""
    date_str = birth_date.cast("string")
    parsed_date = F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))
    season_start = F.make_date(
        season, F.lit(SEASON_START_MONTH), F.lit(SEASON_START_DAY)
    )
    return round_half_even(F.datediff(season_start, parsed_date) / DAYS_PER_YEAR, 1)


def round_age(age: Column) -> Column:
    """Round age to the nearest integer using half-even rounding."""
    return F.rint(age).cast("int")


def age_discount(
    age: Column, prime_age: float = PRIME_AGE, rate: float = DISCOUNT_RATE
) -> Column:
    """Return the discount factor: 1 up to the prime age, decreasing after it, and null if age is null."""
    years_past_prime = F.when(age < prime_age, 0.0).otherwise(age - prime_age)
    return 1.0 / (1.0 + rate * years_past_prime)
