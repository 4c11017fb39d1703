"""Land raw orders in the hot table, deduplicating by order id so only the first is ever stored."""

import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.ingest.parsing import filter_storable_messages
from ordermill.operators.dedup import first_per_key, filter_new_rows
from ordermill.schema import (
    ARCHIVED_ORDERS,
    IMPORTED_ORDERS,
    ORDER_FIELDS,
    ORDERS_LIVE,
    RETIRED_ORDER_IDS,
    TableSpec,
)
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OUTCOMES = ("stored", "duplicate", "rejected")

# One row per batch. consumed_so_far is the inclusive running total of stored + duplicate messages.
LANDING_LOG = TableSpec(
    "landing_log",
    "batch_id BIGINT, consumed_so_far BIGINT, "
    + ", ".join(
        f"{outcome}_count BIGINT, last_{outcome}_offset BIGINT" for outcome in OUTCOMES
    ),
)
SKIPPED_DUPLICATES = TableSpec(
    "skipped_duplicates", "batch_id BIGINT, msg_offset BIGINT, order_id STRING"
)


def to_hot_rows(parsed: DataFrame) -> DataFrame:
    """Convert storable messages to hot table rows, keeping the full payload as ``raw_json``."""
    raw_json = F.col("payload").cast("string").alias("raw_json")
    metadata_cols = ("msg_offset", "arrived_at", "arrival")
    return filter_storable_messages(parsed).select(
        *ORDER_FIELDS, raw_json, *metadata_cols
    )


def get_known_order_ids(
    warehouse: Warehouse, near: DataFrame | None = None
) -> DataFrame:
    """Return hot and archived order ids, optionally pruning the scan using the ids in ``near``."""
    specs = (ORDERS_LIVE, RETIRED_ORDER_IDS, ARCHIVED_ORDERS, IMPORTED_ORDERS)
    tables = [
        warehouse[spec]
        for spec in specs
        if spec == ORDERS_LIVE or warehouse[spec].exists()
    ]
    return reduce(
        DataFrame.union, (table.read(near=near).select("order_id") for table in tables)
    )


def land_orders(warehouse: Warehouse, parsed: DataFrame, label: str = "") -> None:
    """Insert the first arrival of each new order. Cache ``parsed``, as it is read repeatedly."""
    first_arrivals = first_per_key(to_hot_rows(parsed), "order_id", "arrival")
    known_ids = get_known_order_ids(warehouse, near=parsed.select("order_id"))
    warehouse[ORDERS_LIVE].append(
        filter_new_rows(first_arrivals, known_ids, ["order_id"]), label
    )


def report_landing(
    warehouse: Warehouse, parsed: DataFrame, batch_id: int, label: str
) -> None:
    """Store and log the outcome counts of a landed batch, and record its skipped duplicates.

    Outcomes are derived from the rows written under ``label``, so a replay reproduces them.
    Counts are observed during the duplicates write, or aggregated separately if it already ran.
    """
    skipped_table = warehouse[SKIPPED_DUPLICATES]
    stored = (
        warehouse[ORDERS_LIVE]
        .read_write(label)
        .selectExpr("msg_offset", "true AS is_stored")
    )
    outcome = F.when(F.col("is_stored"), "stored").when(
        F.isnull("order_id"), "rejected"
    )
    classified = (
        parsed.select("msg_offset", "order_id")
        .join(stored, "msg_offset", "left")
        .withColumns(
            {"outcome": outcome.otherwise("duplicate"), "batch_id": F.lit(batch_id)}
        )
    )
    if not skipped_table.labelled(label):
        observation = Observation()
        observed = classified.observe(observation, *_outcome_counts())
        skipped_table.append(observed.filter("outcome = 'duplicate'"), label)
        _log_counts(warehouse, observation.get, batch_id, label)
    elif not warehouse[LANDING_LOG].labelled(label):
        _log_counts(
            warehouse,
            classified.agg(*_outcome_counts()).first().asDict(),
            batch_id,
            label,
        )


def compute_landing_totals(warehouse: Warehouse) -> DataFrame:
    """Return message count, distinct orders and last offset per outcome over all logged batches."""
    skipped_count = (
        warehouse[SKIPPED_DUPLICATES].read().select("order_id").distinct().count()
    )
    order_counts = {
        "stored": F.sum("stored_count"),
        "duplicate": F.lit(skipped_count),
        "rejected": F.lit(0),
    }
    totals = (
        F.struct(
            F.lit(outcome).alias("outcome"),
            F.zeroifnull(F.sum(f"{outcome}_count")).alias("message_count"),
            F.zeroifnull(order_counts[outcome]).cast("long").alias("order_count"),
            F.max(f"last_{outcome}_offset").alias("last_offset"),
        )
        for outcome in OUTCOMES
    )
    return (
        warehouse[LANDING_LOG]
        .read()
        .agg(F.array(*totals).alias("all"))
        .select(F.inline("all"))
    )


def _outcome_counts() -> Iterator[Column]:
    for outcome in OUTCOMES:
        has_outcome = F.col("outcome") == outcome
        yield F.count_if(has_outcome).alias(f"{outcome}_count")
        yield F.max(F.when(has_outcome, F.col("msg_offset"))).alias(
            f"last_{outcome}_offset"
        )


def _log_counts(warehouse: Warehouse, counts: dict, batch_id: int, label: str) -> None:
    table = warehouse[LANDING_LOG]
    if table.labelled(label):
        return
    entry = {"batch_id": batch_id} | counts
    previous_total = (
        table.read().agg(F.max("consumed_so_far")).first()[0] if table.exists() else 0
    )
    entry["consumed_so_far"] = (
        previous_total + entry["stored_count"] + entry["duplicate_count"]
    )
    columns = {name: F.lit(value) for name, value in entry.items()}
    table.append(warehouse.spark.range(0, 1, 1, 1).withColumns(columns), label)
    log.info(
        "Batch %(batch_id)d: %(stored_count)d stored, %(duplicate_count)d duplicates skipped, "
        "%(rejected_count)d rejected; %(consumed_so_far)d consumed so far",
        entry,
    )
