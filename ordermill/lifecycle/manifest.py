"""Archive names, and the manifest that records what each archiving run stored."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import order_time, format_utc_iso
from ordermill.schema import TableSpec
from ordermill.sources.warehouse import Warehouse

NAME_PREFIX = "archive_"

MANIFEST = TableSpec(
    "archive_manifest",
    "archived_at TIMESTAMP, archive_name STRING, record_count BIGINT, "
    "min_order_ts TIMESTAMP, max_order_ts TIMESTAMP",
    key=("archived_at",),
)


def archive_name(archived_at: datetime) -> str:
    """Return the archive name for a timestamp, formatted as ``archive_yyyyMMddHHmmss`` in UTC."""
    return f"{NAME_PREFIX}{archived_at.astimezone(UTC):%Y%m%d%H%M%S}"


def describe_archives(archived_orders: DataFrame) -> DataFrame:
    """Return the archive name, record count and order time range for each ``archived_at``."""
    timestamp_suffix = F.translate(
        format_utc_iso("archived_at").substr(1, 19), "-T:", ""
    )
    return (
        archived_orders.withColumn("order_ts", order_time())
        .groupBy("archived_at")
        .agg(
            F.concat(F.lit(NAME_PREFIX), timestamp_suffix).alias("archive_name"),
            F.count("*").alias("record_count"),
            F.min("order_ts").alias("min_order_ts"),
            F.max("order_ts").alias("max_order_ts"),
        )
    )


def record_archives(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert new or changed entries from ``describe_archives`` into the manifest."""
    manifest = warehouse[MANIFEST]
    manifest.upsert(entries.subtract(manifest.read()))
