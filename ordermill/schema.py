"""Schemas for the order record and the core tables built from it.

Tables are always read with their declared schema, never an inferred one. A table used by
a single job is declared in that job's module.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.times import parse_iso_time, utc_date

HASH_BUCKETS = 2**16

# Order message fields and their types, in the order that producers write them.
ORDER_TYPES = {
    "order_id": "STRING",
    "order_timestamp": "STRING",
    "customer_id": "STRING",
    "product_id": "STRING",
    "category": "STRING",
    "quantity": "INT",
    "unit_price": "DOUBLE",
    "discount": "DOUBLE",
    "tax": "DOUBLE",
    "shipping_cost": "DOUBLE",
    "total_amount": "DOUBLE",
    "payment_type": "STRING",
    "payment_status": "STRING",
    "city": "STRING",
    "country": "STRING",
    "loyalty_tier": "STRING",
    "order_status": "STRING",
}
ORDER_FIELDS = tuple(ORDER_TYPES)
TEXT_FIELDS = tuple(
    name for name, data_type in ORDER_TYPES.items() if data_type == "STRING"
)
MONEY_FIELDS = tuple(
    name for name, data_type in ORDER_TYPES.items() if data_type == "DOUBLE"
)

# Order fields stored in the fact table. Category and loyalty tier are stored in the dimensions.
FACT_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_timestamp",
    "city",
    "country",
    "payment_type",
    "payment_status",
    "quantity",
    "unit_price",
    "discount",
    "tax",
    "shipping_cost",
    "total_amount",
    "order_status",
)


def order_ddl(fields: Iterable[str] = ORDER_FIELDS) -> str:
    """Return a Spark DDL schema string for the given order fields."""
    return ", ".join(f"{name} {ORDER_TYPES[name]}" for name in fields)


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from a ``source`` column at write time."""

    name: str
    type: str
    source: str
    compute: Callable[[Column], Column]

    def value(self) -> Column:
        """Return the expression that computes this column."""
        return self.compute(F.col(self.source))


def bucket_of(key: str) -> DerivedColumn:
    """Define a hash ``bucket`` column. Sorting by it lets point lookups skip most Parquet pages."""
    return DerivedColumn(
        "bucket", "INT", key, lambda value: F.pmod(F.hash(value), F.lit(HASH_BUCKETS))
    )


def day_of(timestamp_column: str) -> DerivedColumn:
    """Define a ``day`` column holding the UTC date of ``timestamp_column``."""
    return DerivedColumn("day", "DATE", timestamp_column, utc_date)


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of a table.

    If the table has a ``key``, writes are upserts that replace all existing rows with the same
    key. Otherwise, writes append. Filters on ``partition_by`` prune partitions, and filters on
    ``sort_by`` skip most of each file. Both may reference ``derived`` columns. A JSON table may
    be written ``gzipped``; reads support both plain and gzipped files.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    derived: tuple[DerivedColumn, ...] = ()
    format: str = "parquet"
    gzipped: bool = False

    @property
    def stored_ddl(self) -> str:
        """DDL for the declared columns followed by the derived columns."""
        return ", ".join(
            [self.ddl, *(f"{column.name} {column.type}" for column in self.derived)]
        )


def clustered_table_spec(
    cluster_column: str, name: str, ddl: str, key: tuple[str, ...] = ()
) -> TableSpec:
    """Define a table sorted by the hash bucket of ``cluster_column`` for fast point lookups."""
    return TableSpec(
        name, ddl, key, sort_by=("bucket",), derived=(bucket_of(cluster_column),)
    )


ORDER_MESSAGES = TableSpec(
    "order_messages", "msg_offset BIGINT, arrived_at TIMESTAMP, payload BINARY"
)

# In the next two tables, msg_offset identifies a row's source message, or is null if it has none.
ORDERS_LIVE = TableSpec(
    "orders_live",
    f"{order_ddl()}, raw_json STRING, msg_offset BIGINT",
    partition_by=("order_date",),
    sort_by=("bucket",),
    derived=(
        DerivedColumn("size_bytes", "INT", "raw_json", F.octet_length),
        bucket_of("order_id"),
        DerivedColumn(
            "order_date",
            "DATE",
            "order_timestamp",
            lambda t: utc_date(parse_iso_time(t)),
        ),
    ),
)
FACT_ORDERS = TableSpec(
    "fact_orders", f"{order_ddl(FACT_FIELDS)}, loaded_at TIMESTAMP, msg_offset BIGINT"
)

DIM_CUSTOMERS = clustered_table_spec(
    "customer_id",
    "dim_customers",
    "customer_id STRING, loyalty_tier STRING, loaded_at TIMESTAMP",
)
DIM_PRODUCTS = clustered_table_spec(
    "product_id",
    "dim_products",
    "product_id STRING, category STRING, loaded_at TIMESTAMP",
)
# The two dimensions above store each (key, attribute) pair once. These load history tables
# record the pair for every batch that contained it.
DIMENSION_LOADS = {
    DIM_CUSTOMERS: TableSpec("customer_tier_loads", DIM_CUSTOMERS.ddl),
    DIM_PRODUCTS: TableSpec("product_category_loads", DIM_PRODUCTS.ddl),
}
DIM_TIME = TableSpec(
    "dim_time",
    "order_timestamp STRING, date DATE, hour INT, minute INT",
    sort_by=("date",),
)
DIM_LOCATION = TableSpec("dim_location", "city STRING, country STRING")
DIM_PAYMENTS = TableSpec("dim_payments", "payment_type STRING, payment_status STRING")

KPI_DDL = "revenue DOUBLE, avg_order_value DOUBLE, failed_payments BIGINT, cancelled_orders BIGINT"
KPI_CITY = TableSpec("kpi_city", f"city STRING, {KPI_DDL}")
KPI_LOG = TableSpec(
    "kpis",
    f"batch_id BIGINT, loaded_at TIMESTAMP, city STRING, order_count BIGINT, {KPI_DDL}",
)

ARCHIVED_ORDERS = clustered_table_spec(
    "order_id", "archived_orders", f"{order_ddl()}, archived_at TIMESTAMP"
)
IMPORTED_ORDERS = clustered_table_spec(
    "order_id",
    "imported_orders",
    f"file_name STRING, position INT, archived_at TIMESTAMP, {order_ddl()}",
)
ARCHIVE_FILES = TableSpec("archive_files", "file_name STRING, file_text STRING")

# Index of orders that were moved, purged or merged into an archive, with their archive timestamps.
# Used to detect resends and locate earlier copies without reading any JSON.
RETIRED_ORDER_IDS = clustered_table_spec(
    "order_id", "retired_order_ids", "order_id STRING, archived_at TIMESTAMP"
)

STAR_TABLES = (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_TIME,
    DIM_LOCATION,
    DIM_PAYMENTS,
    FACT_ORDERS,
    KPI_LOG,
)
