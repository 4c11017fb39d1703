"""Loyalty tier history, derived from the load timestamps of the customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import (
    TOTAL_COLUMNS,
    order_total_aggregates,
    revenue_kpis,
    sum_columns,
)
from ordermill.operators.running import (
    max_before,
    min_after,
    hot_key_minute_blocks,
    sum_before,
    with_running_aggregates,
)
from ordermill.session import checkpointed


def build_tier_history(customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tier, with versions numbered from 1.

    ``valid_to`` is the start of the next version, or null for the current version.
    """
    window_args = {
        "keys": ["customer_id"],
        "order": ["loaded_at"],
        "block": hot_key_minute_blocks(customers, "customer_id", "loaded_at"),
    }
    previous = max_before(F.struct("loaded_at", "loyalty_tier"))
    changes = checkpointed(
        with_running_aggregates(
            _tier_per_load(customers), **window_args, previous=previous
        )
        .filter(~F.col("loyalty_tier").eqNullSafe(F.col("previous.loyalty_tier")))
        .drop("previous")
    )
    versions = with_running_aggregates(
        changes,
        **window_args,
        earlier=sum_before(F.lit(1)),
        valid_to=min_after(F.col("loaded_at"))
    )
    return versions.select(
        "customer_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "loyalty_tier",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
    )


def revenue_by_as_of_tier(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by the customer's tier as of each fact's load time.

    The as-of join is implemented as an ordered merge. Facts are aggregated per customer and load,
    unioned with the tier records, and assigned the latest tier at or before their load time.
    """
    sales = facts.groupBy("customer_id", "loaded_at").agg(*order_total_aggregates())
    events = sales.unionByName(_tier_per_load(customers), allowMissingColumns=True)
    tier_record = F.when(~F.col("is_sale"), F.struct("loaded_at", "loyalty_tier"))
    events_with_tier = with_running_aggregates(
        events.withColumn("is_sale", F.col("order_count").isNotNull()),
        keys=["customer_id"],
        order=["loaded_at", "is_sale"],
        block=hot_key_minute_blocks(
            facts.select("customer_id").union(customers.select("customer_id")),
            "customer_id",
            "loaded_at",
        ),
        held=max_before(tier_record),
    )
    return (
        events_with_tier.filter("is_sale")
        .groupBy(F.col("held.loyalty_tier").alias("loyalty_tier"))
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            *sum_columns(*TOTAL_COLUMNS)
        )
        .select("loyalty_tier", "order_count", "customer_count", *revenue_kpis())
    )


def _tier_per_load(customers: DataFrame) -> DataFrame:
    loads = customers.groupBy("customer_id", "loaded_at")
    return loads.agg(F.max("loyalty_tier").alias("loyalty_tier"))
