"""Queries that build, repair, validate and join the star schema."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import TOTAL_DECIMAL_TYPE, money_sum, to_double_or_zero
from ordermill.plans.inputs import (
    read_clean_backlog,
    read_dimension_history,
    read_table,
    read_tables,
    create_working_copy,
)
from ordermill.schema import (
    ARCHIVED_ORDERS,
    DIM_CUSTOMERS,
    DIM_LOCATION,
    DIM_PAYMENTS,
    DIM_PRODUCTS,
    DIM_TIME,
    FACT_FIELDS,
    FACT_ORDERS,
    KPI_CITY,
    ORDERS_LIVE,
    TableSpec,
)
from ordermill.session import checkpointed, new_work_folder
from ordermill.star import checks, dimensions, joins, loading, serving, tiers, views


def dim_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog into the customer dimension, deduplicating on customer and tier."""
    warehouse = create_working_copy(spark, data_dir, DIM_CUSTOMERS)
    join_keys = list(dimensions.DIMENSION_FIELDS[DIM_CUSTOMERS])
    before = (
        warehouse[DIM_CUSTOMERS]
        .read()
        .select(*join_keys, F.lit(False).alias("is_new"))
        .distinct()
    )
    dimensions.merge_customers(warehouse, read_clean_backlog(spark, data_dir))
    after = warehouse[DIM_CUSTOMERS].read().select(join_keys)
    return after.join(before, join_keys, "left").fillna({"is_new": True})


def dim_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's current category from the backlog and classify the changes."""
    warehouse = create_working_copy(spark, data_dir, DIM_PRODUCTS)
    before = dimensions.get_or_init_current_products(warehouse)
    dimensions.upsert_categories(warehouse, read_clean_backlog(spark, data_dir))
    return dimensions.classify_category_changes(
        before, dimensions.get_or_init_current_products(warehouse)
    )


def dim_time_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the time dimension from the fact table's timestamp strings."""
    return _rebuild_and_read_dimension(spark, data_dir, DIM_TIME)


def dim_location_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the location dimension from the fact table."""
    return _rebuild_and_read_dimension(spark, data_dir, DIM_LOCATION)


def dim_payments_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the payment dimension from the fact table."""
    return _rebuild_and_read_dimension(spark, data_dir, DIM_PAYMENTS)


def fact_orders_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate facts caused by restarts and resends, keeping each order's first load."""
    warehouse = create_working_copy(spark, data_dir, FACT_ORDERS)
    return loading.deduplicate_facts(warehouse).select(
        *FACT_FIELDS, "loaded_at", "copies"
    )


def fact_orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table from hot and archived orders, and return the inserted rows."""
    warehouse = create_working_copy(
        spark, data_dir, FACT_ORDERS, ORDERS_LIVE, ARCHIVED_ORDERS
    )
    return loading.backfill_facts(warehouse).select(*FACT_FIELDS)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalised row per fact, with current tier, current category and time parts."""
    histories = (
        read_dimension_history(spark, data_dir, spec)
        for spec in (DIM_CUSTOMERS, DIM_PRODUCTS)
    )
    return joins.denormalise_facts(read_table(spark, data_dir, FACT_ORDERS), *histories)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product keys that are missing, unused, conflicting or duplicated."""
    tables = read_tables(spark, data_dir, FACT_ORDERS, DIM_CUSTOMERS, DIM_PRODUCTS)
    return checks.find_key_violations(*tables)


def live_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hot orders with facts to explain why the dashboard and the KPI table differ."""
    return checks.summarise_reconciliation(
        *read_tables(spark, data_dir, ORDERS_LIVE, FACT_ORDERS)
    )


def repeated_loads_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's duplicates of earlier loads to identify replays after restarts."""
    return checks.count_duplicates_per_batch(read_table(spark, data_dir, FACT_ORDERS))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a city's KPIs, with orders and revenue per variant."""
    return checks.find_city_variants(read_table(spark, data_dir, FACT_ORDERS))


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's loyalty tier history with validity periods (SCD Type 2)."""
    return tiers.build_tier_history(
        read_dimension_history(spark, data_dir, DIM_CUSTOMERS)
    )


def revenue_by_tier_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's tier as of each order's load time."""
    facts = read_table(spark, data_dir, FACT_ORDERS)
    return tiers.revenue_by_as_of_tier(
        facts, read_dimension_history(spark, data_dir, DIM_CUSTOMERS)
    )


def net_revenue_sql(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("country", "city", "category"),
    where: str = "payment_status != 'failed' AND order_status != 'cancelled'",
    having: str = "order_count >= 5",
) -> DataFrame:
    """Query the star schema in SQL for net revenue, grouped by location and category by default."""
    tables = (FACT_ORDERS, DIM_PRODUCTS)
    views.register_views(create_working_copy(spark, data_dir, *tables), tables)
    return views.sales_by(spark, by, where, having).withColumnRenamed(
        "revenue", "net_revenue"
    )


def serving_store_sync(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = (datetime(2025, 5, 1, tzinfo=UTC), None, None),
) -> DataFrame:
    """Sync a new serving store once per cutoff, and report row counts and revenue after each sync.

    By default, sync the rows loaded before May 2025, then sync twice with no cutoff.
    """
    warehouse = create_working_copy(spark, data_dir, *serving.BATCHED_TABLES)
    store = serving.ServingStore(
        "parquet", {"path": f"{new_work_folder(spark)}/{{table}}"}
    )
    revenue_exprs = {
        FACT_ORDERS: to_double_or_zero(money_sum("total_amount")),
        KPI_CITY: to_double_or_zero(F.sum(F.col("revenue").cast(TOTAL_DECIMAL_TYPE))),
    }

    def sync_and_report(sync_number: int, loaded_before: datetime | None) -> DataFrame:
        summaries = (
            store[spec]
            .read_or_empty(spark, spec)
            .agg(
                F.lit(sync_number).alias("sync_number"),
                F.lit(spec.name).alias("table_name"),
                F.lit(sent_count).cast("long").alias("sent_rows"),
                F.count("*").alias("stored_rows"),
                F.lit(revenue_exprs.get(spec)).cast("double").alias("revenue"),
            )
            for spec, sent_count in serving.sync_store(
                warehouse, store, loaded_before
            ).items()
        )
        return checkpointed(reduce(DataFrame.union, summaries))

    return reduce(
        DataFrame.union,
        [sync_and_report(*sync_args) for sync_args in enumerate(cutoffs, start=1)],
    )


def _rebuild_and_read_dimension(
    spark: SparkSession, data_dir: str, dimension: TableSpec
) -> DataFrame:
    warehouse = create_working_copy(spark, data_dir, FACT_ORDERS)
    dimensions.rebuild_dimension(warehouse, dimension)
    return warehouse[dimension].read()
