"""Exact arithmetic on monetary amounts stored as doubles with cent precision.

Floating-point sums depend on the order of addition, and therefore on partitioning and batch
boundaries. Amounts are summed as integer cents instead and cast to double only for reporting.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_LIMIT = 1e16
AMOUNT_DECIMAL_TYPE = "DECIMAL(18, 2)"
TOTAL_DECIMAL_TYPE = "DECIMAL(32, 2)"
CENT = Decimal("0.01")

_LOW_BITS = 30


def to_cents(col_name: str) -> Column:
    """Convert a money column to integer cents, splitting off whole units to preserve precision."""
    amount = F.col(col_name)
    whole_units = amount.cast("long")
    return whole_units * 100 + F.rint((amount - whole_units) * 100).cast("long")


def money_sum(col_name: str) -> Column:
    """Aggregate a money column to an exact decimal sum, or null if it has no values.

    The high and low bits of the cents are summed separately. Two integer sums are several times
    faster than one decimal sum, and amounts close to ``MONEY_LIMIT`` don't overflow them.
    """
    cents = to_cents(col_name)
    high_sum = F.sum(F.shiftright(cents, _LOW_BITS))
    low_sum = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return (high_sum * (CENT * 2**_LOW_BITS) + low_sum * CENT).cast(TOTAL_DECIMAL_TYPE)


def to_double_or_zero(total: Column) -> Column:
    """Cast an exact total to double, replacing null with zero."""
    return F.coalesce(total.cast("double"), F.lit(0.0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_dollars(amount: Column) -> Column:
    """Format an exact amount for display, e.g. ``$1,234.50`` or ``$-3.00``."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount, 2), 2))
