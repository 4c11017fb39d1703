"""Join facts to their dimensions without dropping or duplicating fact rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordermill.functions.times import order_time, utc_date, utc_hour, utc_minute
from ordermill.operators.skew import lookup_join
from ordermill.schema import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_FIELDS, TableSpec
from ordermill.session import checkpointed
from ordermill.star.dimensions import DIMENSION_FIELDS, get_current_values


def with_current_values(
    facts: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Add the customer's current tier, the product's current category or both; null if unknown."""
    joined = facts
    for dimension, dim_df in dimensions.items():
        join_key, _ = DIMENSION_FIELDS[dimension]
        current_values = checkpointed(get_current_values(dim_df, dimension))
        joined = lookup_join(joined, current_values, join_key, keys_from=facts)
    return joined


def with_time_parts(facts: DataFrame) -> DataFrame:
    """Add the UTC date, hour and minute of the order.

    They are computed rather than joined because the time dimension is as large as the fact table.
    """
    time_parts = {
        "order_date": utc_date("order_ts"),
        "order_hour": utc_hour("order_ts"),
        "order_minute": utc_minute("order_ts"),
    }
    return (
        facts.withColumn("order_ts", order_time())
        .withColumns(time_parts)
        .drop("order_ts")
    )


def denormalise_facts(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per fact with all attributes. Facts already include location and payment."""
    joined = with_current_values(
        facts, {DIM_CUSTOMERS: customers, DIM_PRODUCTS: products}
    )
    return with_time_parts(joined.select(*FACT_FIELDS, "loyalty_tier", "category"))
