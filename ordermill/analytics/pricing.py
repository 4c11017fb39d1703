"""Pricing rules: minimum values, the order total formula, and an audit of stored totals.

Discount and tax are calculated on a single unit, regardless of quantity.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import CENT, AMOUNT_DECIMAL_TYPE, to_cents

# Lower bounds for quantity, unit price and shipping cost, and the default tax rate.
MINIMUMS = {"quantity": 1, "unit_price": 5.0, "shipping_cost": 3.0}
TAX_RATE = Decimal("0.08")


def clamp_to_minimums(orders: DataFrame) -> DataFrame:
    """Clamp values to ``MINIMUMS``, preserving nulls, and add a ``was_clamped`` flag."""
    below_minimum = {name: F.col(name) < minimum for name, minimum in MINIMUMS.items()}
    clamped = {
        name: F.when(below_minimum[name], minimum).otherwise(F.col(name))
        for name, minimum in MINIMUMS.items()
    }
    was_clamped = F.greatest(F.lit(False), *below_minimum.values())
    return orders.withColumns({**clamped, "was_clamped": was_clamped})


def reprice(
    orders: DataFrame,
    discount_rate: Decimal | Column,
    tax_rate: Decimal | Column = TAX_RATE,
) -> DataFrame:
    """Recalculate ``discount``, ``tax`` and ``total_amount`` using exact decimal arithmetic.

    Half cents round away from zero. A result is null if any of its inputs is null.
    """
    price = F.col("exact_price")
    shipping = F.col("shipping_cost").cast(AMOUNT_DECIMAL_TYPE)
    total = _order_total(price, F.col("discount"), F.col("tax"), shipping)
    return (
        orders.withColumn("exact_price", F.col("unit_price").cast(AMOUNT_DECIMAL_TYPE))
        .withColumn("discount", F.round(price * discount_rate, 2))
        .withColumn("tax", F.round(price * tax_rate, 2))
        .withColumn("total_amount", total.cast("double"))
        .withColumns({name: F.col(name).cast("double") for name in ("discount", "tax")})
        .drop("exact_price")
    )


def find_inconsistent_totals(facts: DataFrame) -> DataFrame:
    """Return fact rows whose stored total does not match the recalculated total.

    Producers compute the total before rounding the unit price to whole cents, so the tolerance is
    half a cent per unit plus another half cent.
    """
    price = to_cents("unit_price").cast("DECIMAL(18, 0)")
    expected = _order_total(
        price, to_cents("discount"), to_cents("tax"), to_cents("shipping_cost")
    )
    tolerance_half_cents = F.abs(F.col("quantity").cast("long")) + 1
    return (
        facts.withColumn("expected", expected)
        .withColumn("excess", to_cents("total_amount") - F.col("expected"))
        .filter(F.abs("excess") * 2 > tolerance_half_cents)
        .select(
            "order_id",
            "loaded_at",
            "total_amount",
            (F.col("expected") * CENT).cast("double").alias("expected_total"),
            (F.col("excess") * CENT).cast("double").alias("difference"),
        )
    )


def _order_total(
    price: Column, discount: Column, tax: Column, shipping: Column
) -> Column:
    return price * F.col("quantity") + (tax + shipping - discount)
