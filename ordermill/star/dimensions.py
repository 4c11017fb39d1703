"""Derive the five dimensions from orders and keep their tables deduplicated.

Dimensions use natural keys. Every order carries its customer's tier and a product can change
category, so those two dimensions may hold several values per key.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import order_time, utc_date, utc_hour, utc_minute
from ordermill.operators.dedup import filter_new_rows
from ordermill.schema import (
    DIM_CUSTOMERS,
    DIM_LOCATION,
    DIM_PAYMENTS,
    DIM_PRODUCTS,
    DIM_TIME,
    DIMENSION_LOADS,
    FACT_ORDERS,
    TableSpec,
)
from ordermill.sources.warehouse import Warehouse

# The order fields that identify a row of each dimension.
DIMENSION_FIELDS = {
    DIM_CUSTOMERS: ("customer_id", "loyalty_tier"),
    DIM_PRODUCTS: ("product_id", "category"),
    DIM_TIME: ("order_timestamp",),
    DIM_LOCATION: ("city", "country"),
    DIM_PAYMENTS: ("payment_type", "payment_status"),
}
DIMENSIONS_IN_FACTS = (DIM_TIME, DIM_LOCATION, DIM_PAYMENTS)

CURRENT_PRODUCTS = TableSpec(
    "current_products", "product_id STRING, category STRING", key=("product_id",)
)


def dimension_rows(orders: DataFrame, dimension: TableSpec) -> DataFrame:
    """Derive a dimension's distinct rows from orders.

    The time dimension is keyed on the raw timestamp string; its other columns are null if that
    cannot be parsed. Customer and product rows carry the latest ``loaded_at`` of their orders.
    """
    fields = DIMENSION_FIELDS[dimension]
    if dimension not in DIMENSIONS_IN_FACTS:
        return orders.groupBy(*fields).agg(F.max("loaded_at").alias("loaded_at"))
    rows = orders.select(*fields).distinct()
    if dimension != DIM_TIME:
        return rows
    return rows.withColumn("order_ts", order_time()).select(
        "order_timestamp",
        utc_date("order_ts").alias("date"),
        utc_hour("order_ts").alias("hour"),
        utc_minute("order_ts").alias("minute"),
    )


def read_dimension_loads(warehouse: Warehouse, dimension: TableSpec) -> DataFrame:
    """Read the customer or product dimension with a row for every load of each key-value pair."""
    return (
        warehouse[dimension].read().union(warehouse[DIMENSION_LOADS[dimension]].read())
    )


def get_current_values(dim_df: DataFrame, dimension: TableSpec) -> DataFrame:
    """Return the latest loaded value per customer or product, breaking ties by greatest value."""
    key, value = DIMENSION_FIELDS[dimension]
    # Taking the max of a struct requires a sort, so deduplicate with a hash aggregate first.
    distinct_pairs = dimension_rows(dim_df, dimension)
    return distinct_pairs.groupBy(key).agg(
        F.max(F.struct("loaded_at", value))[value].alias(value)
    )


def extend_dimension(
    warehouse: Warehouse, dimension: TableSpec, orders: DataFrame, label: str = ""
) -> None:
    """Append the new dimension rows found in ``orders``, which should be cached.

    For large dimensions, the lookup is pruned to the dates or hash buckets of these orders.
    """
    table = warehouse[dimension]
    rows = dimension_rows(orders, dimension)
    table.append(
        filter_new_rows(rows, table.read(near=rows), DIMENSION_FIELDS[dimension]), label
    )


def record_load(
    warehouse: Warehouse, dimension: TableSpec, orders: DataFrame, label: str
) -> None:
    """Append a batch's tiers or categories to the load history, including those already seen."""
    warehouse[DIMENSION_LOADS[dimension]].append(
        dimension_rows(orders, dimension), label
    )


def rebuild_dimension(warehouse: Warehouse, dimension: TableSpec) -> None:
    """Overwrite one of ``DIMENSIONS_IN_FACTS`` with distinct rows from the full fact table."""
    warehouse[dimension].replace(
        dimension_rows(warehouse[FACT_ORDERS].read(), dimension)
    )


def repair_dimensions(warehouse: Warehouse) -> None:
    """Deduplicate all five dimensions, rebuilding those that can be derived from the fact table."""
    for dimension in DIMENSION_FIELDS:
        if dimension in DIMENSIONS_IN_FACTS:
            rebuild_dimension(warehouse, dimension)
        else:
            warehouse[dimension].rewrite(partial(dimension_rows, dimension=dimension))


def merge_customers(warehouse: Warehouse, clean: DataFrame) -> None:
    """Rewrite the customer dimension with one row per existing or incoming (customer, tier) pair.

    Existing pairs keep their latest load time; new pairs get the current timestamp.
    """
    merge_keys = DIMENSION_FIELDS[DIM_CUSTOMERS]
    loaded_at = F.coalesce(F.max("loaded_at"), F.current_timestamp())

    def merge_incoming(existing: DataFrame) -> DataFrame:
        combined = existing.unionByName(
            clean.select(*merge_keys), allowMissingColumns=True
        )
        return combined.groupBy(*merge_keys).agg(loaded_at.alias("loaded_at"))

    warehouse[DIM_CUSTOMERS].rewrite(merge_incoming)


def get_or_init_current_products(warehouse: Warehouse) -> DataFrame:
    """Read each product's current category, seeding the table from the dimension on first use."""
    table = warehouse[CURRENT_PRODUCTS]
    if not table.exists():
        table.replace(
            get_current_values(
                read_dimension_loads(warehouse, DIM_PRODUCTS), DIM_PRODUCTS
            )
        )
    return table.read()


def upsert_categories(warehouse: Warehouse, clean: DataFrame) -> None:
    """Upsert each product's category from its latest clean message. Only changes are written."""
    latest = clean.groupBy("product_id").agg(
        F.max_by("category", "arrival").alias("category")
    )
    changes = latest.join(
        get_or_init_current_products(warehouse), ["product_id", "category"], "left_anti"
    )
    warehouse[CURRENT_PRODUCTS].upsert(changes)


def classify_category_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each product as ``inserted``, ``updated`` or ``unchanged``."""
    previous_category = F.col("previous_category")
    change_type = (
        F.when(previous_category.isNull(), "inserted")
        .when(previous_category != F.col("category"), "updated")
        .otherwise("unchanged")
    )
    previous_products = before.withColumnRenamed("category", "previous_category")
    return after.join(previous_products, "product_id", "left").withColumn(
        "change", change_type
    )
