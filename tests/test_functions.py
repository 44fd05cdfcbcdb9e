"""Test the column expression helpers. All player names are fictional."""

import pytest
from pyspark.sql import functions as F

from yardline.functions import age, aggregates, numeric, text


@pytest.fixture
def applied(frame):
    """Return a helper that applies a column function to values and collects an input-to-output dict."""

    def apply(column_fn, data_type, values):
        return dict(
            frame(f"value {data_type}", *values)
            .select("value", column_fn(F.col("value")))
            .collect()
        )

    return apply


EXPECTED_NAME_KEYS = {
    "D'Arcy Vale Jr.": "darcy vale",
    "Ann-Lee St. Clair": "annlee st clair",
    "José Ruiz III": "jos ruiz",
    "Al Bo III Jr": "al bo",
    "Al Bo Jr III": "al bo jr",
    "Al Bo Jr Jr": "al bo jr",
    "Al Bo IV III II Sr Jr": "al bo",
    "Al Bo V": "al bo v",
    "  AL   1  BO ": "al bo",
    "Al\tBo\N{NO-BREAK SPACE}Ko\n": "alboko",
    "İlo \N{KELVIN SIGN}ay": "ilo kay",
    "Jr": "jr",
    "İ": "i",
    "Жорвэт Кулмак": "",
    "": "",
    None: "",
}


def test_name_key_ignores_case_punctuation_spacing_and_suffixes(applied):
    assert applied(text.name_key, "STRING", EXPECTED_NAME_KEYS) == EXPECTED_NAME_KEYS


def test_has_name_key_is_true_only_for_non_empty_keys(applied):
    actual = applied(text.has_name_key, "STRING", EXPECTED_NAME_KEYS)
    assert {name: bool(has_key) for name, has_key in actual.items()} == {
        name: bool(key) for name, key in EXPECTED_NAME_KEYS.items()
    }


def test_parse_height_accepts_feet_and_inches_or_a_number(applied):
    expected = {"6-3": 75, " 6 - 3 ": 75, "5-11": 71, "75.5": 75.5, "-5": -5, "7e1": 70}
    expected |= dict.fromkeys(["6-3-1", "6-3.5", "3-Jun", "6'3\"", "6-3\n", "", None])
    assert applied(text.parse_height_inches, "STRING", expected) == expected


def test_numeric_ids_are_formatted_as_integer_strings(applied):
    expected = {
        12345.0: "12345",
        300000668.0: "300000668",
        7.9: "7",
        float("inf"): None,
        None: None,
    }
    assert applied(text.format_numeric_id, "DOUBLE", expected) == expected


def test_join_and_split_round_trip_preserves_list_membership(frame):
    positions_df = frame(
        "positions ARRAY<STRING>", ["WR", None, "K"], ["K", None], [], None
    )
    joined = text.join_list(F.col("positions"))
    before, after = (
        text.contains_any(values, ["WR"])
        for values in (F.col("positions"), text.split_list(joined))
    )
    result_df = positions_df.select(joined, before, after)
    assert list(map(tuple, result_df.collect())) == [
        ("WR,K", True, True),
        ("K", False, False),
        ("", False, False),
        (None, False, False),
    ]


def test_parse_number_accepts_only_decimal_literals(applied):
    expected = {"850": 850, " -9.5 ": -9.5, "+1e2": 100, ".5": 0.5, "5.": 5}
    expected |= dict.fromkeys(["7d", "NaN", "Infinity", "1,204", "--", "1 2", "", None])
    assert applied(numeric.parse_number, "STRING", expected) == expected


def test_json_number_pattern_is_stricter_than_default(applied):
    expected = {"-0.5e1": -5, "0": 0} | dict.fromkeys(
        ["01", "+1", ".5", "5.", " 5", "5\n"]
    )
    assert (
        applied(
            lambda value: numeric.parse_number(value, numeric.JSON_NUMBER_PATTERN),
            "STRING",
            expected,
        )
        == expected
    )


def test_ties_round_to_even(applied):
    rounded = applied(
        lambda value: numeric.round_half_even(value, 2), "DOUBLE", [0.125, 0.375]
    )
    assert rounded == {0.125: 0.12, 0.375: 0.38}
    assert applied(age.round_age, "DOUBLE", [24.5, 25.5, 25.4]) == {
        24.5: 24,
        25.5: 26,
        25.4: 25,
    }


def test_age_requires_valid_iso_birth_date(applied):
    expected = {"1998-09-01": 22.0, "1996-02-29": 24.5}
    invalid_dates = [
        "1999-02-30",
        "1999-2-3",
        "03/02/1999",
        " 1998-09-01",
        "1998-09-01T00",
        "0000-01-01",
        None,
    ]
    expected |= dict.fromkeys(invalid_dates)
    assert (
        applied(
            lambda birth_date: age.age_at_season(birth_date, F.lit(2020)),
            "STRING",
            expected,
        )
        == expected
    )


def test_age_discount_starts_after_prime_age(applied):
    expected = {21.0: 1.0, 22.0: 1.0, 32.0: 1 / 1.4, None: None}
    assert applied(age.age_discount, "DOUBLE", expected) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (None, 9.0), (9.0, None)], -1.0),
        ([(0.1, float(y)) for y in range(50)] + [(7.0, None)], None),
        ([(1.0, 2.0)], None),
        ([], None),
    ],
)
def test_correlation_skips_incomplete_pairs_and_is_null_for_constants(
    frame, pairs, expected
):
    df = frame("x DOUBLE, y DOUBLE", *pairs).repartition(7)
    assert df.select(aggregates.correlation(F.col("x"), F.col("y"))).first()[
        0
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (99.0, None)],
            (3, 2.333333, 2.380476, 0.915),
        ),
        ([(5.0, 5.0), (5.0, 5.0)], (2, 0.0, 0.0, 1.0)),
        ([(5.0, 6.0), (5.0, 4.0)], (2, 1.0, 1.0, 0.0)),
        ([(5.0, 7.0)], (1, 2.0, 2.0, None)),
    ],
)
def test_regression_metrics(frame, pairs, expected):
    metrics = aggregates.regression_metrics(F.col("actual"), F.col("predicted"))
    assert tuple(
        frame("actual DOUBLE, predicted DOUBLE", *pairs).agg(*metrics).first()
    ) == pytest.approx(expected)
