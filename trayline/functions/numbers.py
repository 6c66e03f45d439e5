"""Exact arithmetic on money and counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,3)"
MONEY_TOTAL_TYPE = "decimal(22,3)"


def money_sum(amount: Column | str) -> Column:
    """Sum an amount as ``MONEY_TOTAL_TYPE``; null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to ``MONEY_TYPE``; null on overflow."""
    return (cents * F.lit(Decimal("0.01"))).try_cast(MONEY_TYPE)


def count_non_null_elements(values: Column | str) -> Column:
    """Count the non-null elements of an array; 0 for a null array."""
    return F.coalesce(F.array_size(F.array_compact(values)), F.lit(0))


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Return the quotient as ``decimal(precision, scale)``, rounding half away from zero.

    The denominator must be positive or null, and the numerator must have at most three decimal places.
    Integer division avoids double rounding: decimal division rounds before ``round`` does, which
    can cause a value just below the midpoint to round up.
    """
    scaled_numerator = F.abs(numerator).cast("decimal(27,3)") * (2 * 10**scale)
    units = F.call_function(
        "div", scaled_numerator + denominator, denominator.cast("bigint") * 2
    )
    signed_units = F.when(numerator < 0, -units).otherwise(units)
    return (signed_units * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )


def fill_nulls_with_zero(*column_names: str) -> dict[str, Column]:
    """Return ``withColumns`` expressions that replace nulls with 0. The tinyint literal avoids type widening."""
    return {name: F.expr(f"coalesce({name}, 0Y)") for name in column_names}


def divide_money(total: Column, count: Column) -> Column:
    """Divide a monetary total by a count, rounding to three decimal places; null if the count is 0."""
    return rounded_ratio(total, F.nullifzero(count), 22, 3)


def money_average(amount_col: str) -> Column:
    """Return the mean of a column's non-null values as ``MONEY_TYPE``."""
    return divide_money(F.sum(amount_col), F.count(amount_col)).cast(MONEY_TYPE)
