"""Strict number parsing and exact decimal comparison.

Spark's casts trim whitespace and accept `NaN`, `1d` and hexadecimal floats. These parsers reject
any character outside plain decimal notation, leave syntax validation to the cast, and return null
if either check fails.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    try_divide,
    when,
)

from wickyard.functions.logic import ColumnOrName, to_column
from wickyard.schemas import AMOUNT

_INTEGER_PATTERN = r"^[+-]?\d+\z"
# Java's regex engine matches an explicit character list faster than a range.
_NON_INTEGER_CHAR_PATTERN = "[^-+0123456789]"
_NON_NUMERIC_CHAR_PATTERN = "[^-+0123456789.eE]"


def is_integer_text(text: ColumnOrName) -> Column:
    """Check whether the text is an optionally signed sequence of digits of any length."""
    return to_column(text).rlike(_INTEGER_PATTERN)


def parse_long(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer. Decimal notation such as `12.0` is rejected."""
    return when(
        ~to_column(text).rlike(_NON_INTEGER_CHAR_PATTERN),
        to_column(text).try_cast("long"),
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    # Modulo infinity preserves finite values and maps infinities to NaN. A comparison would need a second cast.
    finite_value = nanvl(to_column(text).try_cast("double") % math.inf, lit(None))
    return when(~to_column(text).rlike(_NON_NUMERIC_CHAR_PATTERN), finite_value)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal as the warehouse's amount type, rounding half up. Return null on overflow."""
    # The cast detects overflow from the exponent alone, so it rejects zeros such as `0e50`.
    zero = when(to_column(text).try_cast("double") == 0, lit(0).cast(AMOUNT))
    return when(
        ~to_column(text).rlike(_NON_NUMERIC_CHAR_PATTERN),
        coalesce(to_column(text).try_cast(AMOUNT), zero),
    )


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer in any decimal notation, such as `12`, `12.0` or `1.2e1`."""
    amount = parse_amount(text)
    is_integral = (amount % 1 == 0) & (parse_double(text) % 1 == 0)
    return coalesce(parse_long(text), when(is_integral, amount.try_cast("long")))


def overflows_int32(value: ColumnOrName) -> Column:
    """Check whether a value overflows a signed 32-bit integer. Return false for null."""
    return to_column(value).isNotNull() & to_column(value).try_cast("int").isNull()


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return call_function(
        "div", to_column(value) - pmod(value, lit(divisor)), lit(divisor)
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would reduce the scale to six."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def whole_part(amount: ColumnOrName) -> Column:
    """Return the floor of the amount; see `sign_of_parts`."""
    return floor(amount)


def fraction_part(amount: ColumnOrName) -> Column:
    """Return the non-negative fractional part: the amount minus its `whole_part`."""
    return pmod(amount, lit(1))


def sign_of_parts(whole: Column, fraction: Column) -> Column:
    """Return a number with the exact sign of `whole + fraction`, provided `abs(fraction)` is below 10^15.

    Spark loses precision in arithmetic on decimal(38,18). The integer and fractional parts are
    narrow enough to add and multiply exactly, and are only recombined here.
    """
    clamped_whole = greatest(least(whole, lit(10**15)), lit(-(10**15)))
    return clamped_whole.cast("decimal(16, 0)") + fraction.cast("decimal(33, 18)")


def exceeds(
    left_factor: int, left: ColumnOrName, right_factor: int, right: ColumnOrName
) -> Column:
    """Check whether `left_factor * left > right_factor * right` for two amounts, without precision loss.

    Both products are rounded to the same scale, which can create a tie but never reverse their order.
    The expensive comparison of integer and fractional parts is therefore only needed for ties.
    """
    factor_type = f"decimal({len(str(max(left_factor, right_factor)))}, 0)"
    left_product = to_column(left) * lit(left_factor).cast(factor_type)
    right_product = to_column(right) * lit(right_factor).cast(factor_type)
    part_diffs = (
        get_part(left) * left_factor - get_part(right) * right_factor
        for get_part in (whole_part, fraction_part)
    )
    return when(
        left_product == right_product, sign_of_parts(*part_diffs) > 0
    ).otherwise(left_product > right_product)
