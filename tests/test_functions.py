"""Edge-case tests for column expressions."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import array

from tests.support.comparing import records
from tests.support.frames import create_df
from wickyard.functions import numbers, times
from wickyard.schemas import AMOUNT, LONG, TEXT, TIME, schema


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    configure({"spark.sql.ansi.enabled": request.param})

    def apply(function, data_type, values):
        df = create_df(
            spark, schema(value=data_type), ({"value": value} for value in values)
        )
        return {
            row["value"]: row["result"]
            for row in records(df.withColumn("result", function("value")))
        }

    return apply


def test_epoch_milliseconds_are_truncated_not_rounded(evaluate):
    expected = {
        1704070799999: "2024-01-01T00:59:59Z",
        -1: "1969-12-31T23:59:59Z",
        2**62: None,
        -(2**63): None,
    }
    assert (
        evaluate(
            lambda value: times.format_iso_timestamp(times.from_epoch_ms(value)),
            LONG,
            expected,
        )
        == expected
    )


def test_compact_timestamp_round_trips_across_dst_transitions(evaluate):
    timestamps = [
        "20210314T023000Z",
        "20210314T053000Z",
        "20211107T034500Z",
        "20211107T044500Z",
    ]
    result = evaluate(
        lambda value: times.format_compact_timestamp(times.parse_stamp(value)),
        TEXT,
        timestamps,
    )
    assert result == dict(zip(timestamps, timestamps))


def test_parse_iso_returns_null_for_malformed_or_invalid_timestamps(evaluate):
    texts = [
        "2021-02-29T00:00:00Z",
        "2021-01-01T00:00:60Z",
        "2021-01-01T00:00:00",
        "2021-1-1T00:00:00Z",
        "２０２１-01-01T00:00:00Z",
    ]
    assert set(evaluate(times.parse_iso, TEXT, texts).values()) == {None}


def test_calendar_columns_use_iso_week_and_calendar_year(evaluate):
    def build_calendar_array(value):
        calendar = times.calendar_columns(value)
        return array(
            calendar["year"], calendar["day_of_week"], calendar["week_of_year"]
        )

    days = {
        date(2021, 1, 1): [2021, 5, 53],
        date(2023, 1, 1): [2023, 0, 52],
        date(2024, 12, 30): [2024, 1, 1],
    }
    expected = {
        datetime(day.year, day.month, day.day, tzinfo=UTC): values
        for day, values in days.items()
    }
    assert evaluate(build_calendar_array, TIME, expected) == expected


def test_parse_amount_rounds_half_up_and_returns_null_on_overflow(evaluate):
    expected = {
        "5e-19": Decimal("1e-18"),
        "4e-19": 0,
        "9" * 20: Decimal("9" * 20),
        "1e20": None,
        "1 ": None,
        "0e50": 0,
    }
    assert evaluate(numbers.parse_amount, TEXT, expected) == expected


@pytest.mark.parametrize(
    "parse", [numbers.parse_long, numbers.parse_double, numbers.parse_amount]
)
def test_numeric_parsers_accept_only_decimal_notation(evaluate, parse):
    texts = [
        "".join(parts)
        for length in range(5)
        for parts in product("1+-.e ", repeat=length)
    ]
    texts += ["NaN", "inf", "1d", "1f", "0x1p3", "1_0", "1,0", "１", "1\n"]
    pattern = (
        r"[+-]?1+" if parse is numbers.parse_long else r"[+-]?(1+\.?1*|\.1+)(e[+-]?1+)?"
    )
    accepted = {
        text: float(value)
        for text, value in evaluate(parse, TEXT, texts).items()
        if value is not None
    }
    assert accepted == {
        text: float(text) for text in texts if re.fullmatch(pattern, text)
    }


def test_exceeds_compares_scaled_amounts_at_full_precision(spark):
    max_amount = Decimal("9" * 20 + "." + "9" * 18)
    values = [
        Decimal(text)
        for text in (
            "0",
            "1e-18",
            "-1e-18",
            "1",
            "1.05",
            "1.050000000000000001",
            "-1.05",
            "-1",
        )
    ]
    pairs = [
        {"left": left, "right": right}
        for left in [*values, max_amount]
        for right in [*values, max_amount]
    ]
    result_df = create_df(spark, schema(left=AMOUNT, right=AMOUNT), pairs).withColumn(
        "exceeds", numbers.exceeds(100, "left", 105, "right")
    )
    for row in records(result_df):
        assert row["exceeds"] == (
            100 * Fraction(row["left"]) > 105 * Fraction(row["right"])
        ), row
