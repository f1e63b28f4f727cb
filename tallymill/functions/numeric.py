"""Exact monetary arithmetic, safe division and strict number parsing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(38,4)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Round the exact quotient of integers or decimals half away from zero, to ``scale`` places (at most five).

    Decimal division rounds at its own scale, so ``round(a / b)`` rounds twice and turns 0.0049996
    into 0.01. Truncating the quotient to one extra digit avoids that. Division by zero returns null.
    """
    scaled = numerator * F.lit(Decimal(10 ** (scale + 1)))
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated * F.lit(Decimal(1).scaleb(-scale - 1)), scale)


def mean_money(amount: Column | str) -> Column:
    """Aggregate a money column to its exact mean, rounded half away from zero to four decimal places."""
    total = F.sum(amount)
    count = zero_to_null(F.count(amount))
    # Fast path: equivalent to ``rounded_ratio``, but several times faster when the scaled total fits in a bigint.
    truncated = F.call_function(
        "div", (total * 100_000).try_cast("bigint"), count
    ) * F.lit(Decimal("0.00001"))
    return F.coalesce(truncated.cast(MONEY), rounded_ratio(total, count, 4).cast(MONEY))


def percent_half_even(part: Column, whole: Column) -> Column:
    """Compute bigint ``part`` as an exact percentage of ``whole``, rounded half to even to two decimal places."""
    abs_part = F.abs(part)
    divisor = zero_to_null(F.abs(whole))

    def divide(scaled: Column) -> Column:
        quotient = F.call_function("div", scaled, divisor)
        remainder = scaled % divisor
        complement = divisor - remainder
        return quotient + (
            (remainder > complement) | ((remainder == complement) & (quotient % 2 == 1))
        ).cast("int")

    # Decimals are much slower than bigints, so use them only where a bigint would overflow.
    rounded = F.when(abs_part < 10**14, divide(abs_part * 10_000)).otherwise(
        divide(abs_part * F.lit(Decimal(10_000)))
    )
    return (
        F.when((part < 0) == (whole < 0), 1).otherwise(-1)
        * rounded
        * F.lit(Decimal("0.01"))
    )


def times_units(price: Column, units: Column) -> Column:
    """Multiply a scale-10 decimal by a bigint without precision loss.

    Spark reduces a product's scale to six when its declared precision exceeds 38. Multiplying the integer
    and fractional parts of the price separately keeps each product within that limit.
    """
    integer_part = F.floor(price).cast("decimal(26,0)")
    fractional_part = (price.cast("decimal(36,10)") - integer_part).cast(
        "decimal(10,10)"
    )
    return (integer_part * units).cast("decimal(27,0)") + fractional_part * units


def from_micros(micros: Column) -> Column:
    """Convert micros (millionths of a currency unit) to an exact decimal amount."""
    return micros * F.lit(Decimal("0.000001"))


def zero_to_null(value: Column) -> Column:
    return F.when(value != 0, value)


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a string such as ``" -12.50 "`` as a double. Return null for exponents, units or words."""
    return F.when(
        text.rlike(r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double")
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint. Return null for anything else."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_id(text: Column) -> Column:
    """Parse a bigint in canonical form only: no whitespace, plus sign or leading zeros."""
    return F.when(text.rlike(r"\A(0|-?[1-9][0-9]*)\z"), text.try_cast("bigint"))
