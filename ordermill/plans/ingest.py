"""Queries on order messages and the raw orders ingested into the hot table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.ingest import monitoring, quality, synthetic
from ordermill.ingest.landing import land_orders
from ordermill.ingest.parsing import parse_messages
from ordermill.ingest.publishing import publish
from ordermill.ingest.quarantine import QUARANTINE, quarantine_backlog
from ordermill.ingest.repairs import replay_quarantine
from ordermill.plans.inputs import read_parsed_backlog, read_table, create_working_copy
from ordermill.schema import (
    ARCHIVED_ORDERS,
    FACT_FIELDS,
    FACT_ORDERS,
    ORDER_FIELDS,
    ORDERS_LIVE,
)
from ordermill.session import cached, new_work_folder
from ordermill.sources.topics import FileTopic
from ordermill.sources.warehouse import create_empty_warehouse


def parse_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into its 17 typed order fields and flag whether all of them are valid."""
    is_clean = F.col("reason").isNull().alias("is_clean")
    return read_parsed_backlog(spark, data_dir).select(
        "msg_offset", *ORDER_FIELDS, is_clean
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be loaded as facts and return their rejection reasons."""
    warehouse = create_empty_warehouse(spark)
    quarantine_backlog(warehouse, read_parsed_backlog(spark, data_dir))
    payload_bytes = F.octet_length("payload").alias("payload_bytes")
    return (
        warehouse[QUARANTINE]
        .read()
        .select("msg_offset", "reason", "live_reason", payload_bytes)
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined messages that can be repaired unambiguously and return the new facts."""
    warehouse = create_working_copy(spark, data_dir, FACT_ORDERS)
    quarantine_backlog(warehouse, read_parsed_backlog(spark, data_dir))
    return replay_quarantine(warehouse).select("msg_offset", *FACT_FIELDS)


def ingest_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored, duplicate and rejected messages per hour, with a running total."""
    return monitoring.count_outcomes_by_hour(read_parsed_backlog(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate order message and the fields it would have changed."""
    return monitoring.skipped_duplicates(read_parsed_backlog(spark, data_dir))


def arrival_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival lag on the topic, which indicates how complete recent minutes are."""
    return monitoring.compute_lag_by_hour(read_parsed_backlog(spark, data_dir))


def live_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog into the hot table, skipping orders that are already stored or archived."""
    warehouse = create_working_copy(spark, data_dir, ORDERS_LIVE, ARCHIVED_ORDERS)
    hot_table = warehouse[ORDERS_LIVE]
    label = "backlog"
    existing = hot_table.read().withColumn("is_new", F.lit(False))
    with cached(read_parsed_backlog(spark, data_dir)) as parsed:
        land_orders(warehouse, parsed, label)
    inserted = hot_table.read_write(label).withColumn("is_new", F.lit(True))
    return existing.union(inserted).select(*ORDER_FIELDS, "is_new")


def extra_fields_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order fields that producers send outside the schema, by JSON type and frequency."""
    return quality.find_extra_fields(
        read_table(spark, data_dir, ORDERS_LIVE, for_json=True)
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the hot table for null, blank, negative and distinct values."""
    return quality.profile_fields(read_table(spark, data_dir, ORDERS_LIVE))


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived orders to a new topic and return its messages as a consumer reads them."""
    topic = FileTopic(new_work_folder(spark))
    publish(read_table(spark, data_dir, ARCHIVED_ORDERS, for_json=True), topic)
    return parse_messages(topic.read(spark)).select(
        *ORDER_FIELDS, F.col("payload").cast("string")
    )


def synthetic_orders(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    cities: Sequence[str] = synthetic.CITIES,
    country: str = synthetic.COUNTRY,
) -> DataFrame:
    """Generate one seeded synthetic order per fact row, sampled from the shop's distributions."""
    num_orders = read_table(spark, data_dir, FACT_ORDERS).count()
    return synthetic.generate_orders(
        spark, num_orders, seed, cities=cities, country=country
    )
