"""Column expression tests with hand-computed results. Edge-case strings are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, unhex

from retailmart.functions import dates, numbers, text
from retailmart.functions.parsing import parse
from retailmart.operators.frames import create_local_frame
from retailmart.schema import INT, MONEY, TIMESTAMP
from tests.support.rows import MAX_AMOUNT, SENTINEL_DATE

CENT = Decimal("0.01")


@pytest.fixture
def evaluate(spark):
    """Return a function that maps each input (a scalar or tuple) to an expression's result."""

    def evaluate_expression(expression, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        result_rows = (
            create_local_frame(spark, schema, rows).select(expression).collect()
        )
        return {value: result for value, (result,) in zip(inputs, result_rows)}

    return evaluate_expression


def test_days_between_counts_date_boundaries(evaluate):
    expected = {
        (datetime(2024, 2, 28, 23, 59, 59), datetime(2024, 2, 29, 0, 0, 1)): 1,
        (datetime(2024, 2, 28, 0, 0, 1), datetime(2024, 2, 28, 23, 59, 59)): 0,
        (datetime(2024, 3, 1), datetime(2024, 2, 28, 23)): -2,
        (datetime(2024, 3, 1), None): None,
    }
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(dates.days_between("a", "b"), schema, expected) == expected


def test_months_between_ignores_days(evaluate):
    expected = {
        (date(2023, 12, 31), date(2024, 1, 1)): 1,
        (date(2024, 1, 1), date(2024, 1, 31)): 0,
    }
    assert (
        evaluate(dates.months_between("a", "b"), "a date, b date", expected) == expected
    )


def test_week_of_year_resets_on_january_first_and_increments_on_sundays(evaluate):
    expected, week = {}, 0
    for day in (date(2000, 1, 1) + timedelta(days=n) for n in range(29 * 366)):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        expected[day] = week

    assert max(expected.values()) == 54
    assert evaluate(dates.sunday_week_of_year("day"), "day date", expected) == expected


def test_only_the_exact_placeholder_becomes_null(evaluate):
    after_sentinel = SENTINEL_DATE + timedelta(microseconds=1)
    expected = {SENTINEL_DATE: None, after_sentinel: after_sentinel, None: None}
    assert (
        evaluate(dates.placeholder_to_null("t"), "t timestamp_ntz", expected)
        == expected
    )


def test_mean_is_truncated_toward_zero(evaluate):
    expected = {(5, 3): 1, (-5, 3): -1, (2**62 - 1, 2**61): 1}
    assert (
        evaluate(numbers.truncated_mean("s", "n"), "s bigint, n bigint", expected)
        == expected
    )


def test_fits_money_accepts_max_amount_and_rejects_overflow(evaluate):
    expected = {
        sign * (MAX_AMOUNT + excess): not excess
        for sign in (1, -1)
        for excess in (0, CENT)
    }
    assert evaluate(numbers.fits_money("a"), "a decimal(19,2)", expected) == expected


def test_length_counts_utf16_code_units(evaluate):
    expected = {"": 0, "ab ": 3, "é": 1, "€€": 2, "a\U0001f600": 3, None: None}
    assert evaluate(text.utf16_length("t"), "t string", expected) == expected
    results = evaluate(text.longer_than("t", 2), "t string", expected)
    assert [value for value, is_too_long in results.items() if is_too_long] == [
        "ab ",
        "a\U0001f600",
    ]


def test_length_check_handles_invalid_utf8(spark):
    invalid_utf8 = unhex(lit("61ff62")).cast("string")
    assert spark.range(1).select(text.longer_than(invalid_utf8, 2)).first()[0]


def test_only_ascii_spaces_count_as_blank(evaluate):
    expected = {"": None, "   ": None, "\t": "\t", "\xa0": "\xa0", " a ": " a "}
    assert evaluate(text.blank_to_null("t"), "t string", expected) == expected


def test_fold_case_normalizes_only_case_and_trailing_spaces(evaluate):
    expected = {"ÉVORA  ": "évora", " Evora": " evora", "TITLE\t": "title\t", "  ": ""}
    assert evaluate(text.fold_case("t"), "t string", expected) == expected


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (
            INT,
            {" +7 ": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1},
            ["", "4.5", "4.0", "1e3", "2147483648", "\t7", "7\n", "٣", "- 1"],
        ),
        (
            MONEY,
            {
                "1": 1,
                "0.005": CENT,
                "-0.005": -CENT,
                "9999999999999999.994": MAX_AMOUNT,
            },
            ["9999999999999999.995", ".5", "5.", "1e2", "NaN", "1,5", "9" * 60],
        ),
        (
            TIMESTAMP,
            {
                " 2024-02-29": datetime(2024, 2, 29),
                "2024-09-29 02:30:00": datetime(2024, 9, 29, 2, 30),
            },
            [
                "2023-02-29",
                "2024-1-5",
                "2024-01-05 24:00:00",
                "2024-01-05T10:00:00",
                "0000-01-01",
            ],
        ),
    ],
    ids=["int", "money", "timestamp"],
)
def test_parse_converts_valid_input_and_returns_null_otherwise(
    evaluate, data_type, accepted, refused
):
    expected = accepted | dict.fromkeys(refused)
    assert evaluate(parse("t", data_type), "t string", expected) == expected
