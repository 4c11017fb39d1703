"""Generate seeded synthetic orders at any scale for load tests and demos."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics.pricing import clamp_to_minimums, reprice
from ordermill.functions.draws import RandomColumnGenerator
from ordermill.functions.times import to_micros, format_utc_iso
from ordermill.schema import ORDER_FIELDS

# Distributions specified by the shop. Each product is (id, category, mean price, price stddev).
PRODUCTS = (
    ("P1001", "Electronics", 1200, 300),
    ("P1002", "Fashion", 80, 25),
    ("P1003", "Home", 300, 70),
    ("P1004", "Beauty", 60, 15),
)
CUSTOMER_NUMBERS = range(1000, 10000)
MEAN_QUANTITY = 2
SHIPPING_MEAN, SHIPPING_DEVIATION = 10, 3
DISCOUNT_RATES = (Decimal("0.00"), Decimal("0.05"), Decimal("0.10"), Decimal("0.15"))
PAYMENT_TYPE_SHARES = {
    "credit_card": 0.45,
    "debit_card": 0.25,
    "paypal": 0.20,
    "cod": 0.10,
}
PAYMENT_STATUS_SHARES = {"success": 0.93, "failed": 0.07}
ORDER_STATUS_SHARES = {"delivered": 0.90, "cancelled": 0.10}
LOYALTY_TIERS = ("silver", "gold", "platinum")
CITIES = ("Karachi", "Lahore", "Islamabad", "Faisalabad")
COUNTRY = "Pakistan"

_ORDERS_PER_TASK = 1_000_000


def generate_orders_from_ticks(
    ticks: DataFrame, seed: int, cities: Sequence[str] = CITIES, country: str = COUNTRY
) -> DataFrame:
    """Generate one order per row of ``ticks``.

    ``ticks`` must have a unique BIGINT ``value`` and a ``timestamp``. This matches the schema of
    Spark's ``rate`` source, so it can be a streaming DataFrame.
    """
    rng = RandomColumnGenerator(seed, F.col("value"))
    catalogue = [F.struct(*map(F.lit, product)) for product in PRODUCTS]
    product = rng.choice("product", catalogue).cast(
        "STRUCT<product_id: STRING, category: STRING, mean: DOUBLE, deviation: DOUBLE>"
    )
    price = rng.normal("price", F.col("product.mean"), F.col("product.deviation"))
    shipping = rng.normal("shipping", SHIPPING_MEAN, SHIPPING_DEVIATION)
    orders = ticks.withColumn("product", product).select(
        rng.uuid("order").alias("order_id"),
        format_utc_iso("timestamp").alias("order_timestamp"),
        F.concat(F.lit("CUST-"), rng.integer("customer", CUSTOMER_NUMBERS)).alias(
            "customer_id"
        ),
        "product.product_id",
        "product.category",
        rng.poisson("quantity", MEAN_QUANTITY).alias("quantity"),
        (F.rint(price * 100) / 100).alias("unit_price"),
        (F.rint(shipping * 100) / 100).alias("shipping_cost"),
        rng.choice("discount", DISCOUNT_RATES).alias("discount_rate"),
        rng.weighted("payment type", PAYMENT_TYPE_SHARES).alias("payment_type"),
        rng.weighted("payment status", PAYMENT_STATUS_SHARES).alias("payment_status"),
        rng.choice("city", cities).alias("city"),
        F.lit(country).alias("country"),
        rng.choice("tier", LOYALTY_TIERS).alias("loyalty_tier"),
        rng.weighted("order status", ORDER_STATUS_SHARES).alias("order_status"),
    )
    return reprice(clamp_to_minimums(orders), F.col("discount_rate")).select(
        *ORDER_FIELDS
    )


def generate_orders(
    spark: SparkSession,
    num_orders: int,
    seed: int = 0,
    start: datetime = datetime(2025, 1, 1, tzinfo=UTC),
    span: timedelta = timedelta(days=30),
    cities: Sequence[str] = CITIES,
    country: str = COUNTRY,
) -> DataFrame:
    """Generate ``num_orders`` orders with uniformly distributed timestamps.

    The same seed produces the same rows on any cluster.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_orders // _ORDERS_PER_TASK
    )
    offset_micros = RandomColumnGenerator(seed, F.col("id")).integer(
        "time", range(to_micros(span))
    )
    ticks = spark.range(0, num_orders, numPartitions=num_partitions).select(
        F.col("id").alias("value"),
        F.timestamp_micros(F.unix_micros(F.lit(start)) + offset_micros).alias(
            "timestamp"
        ),
    )
    return generate_orders_from_ticks(ticks, seed, cities, country)
