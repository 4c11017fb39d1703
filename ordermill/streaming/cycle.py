"""A bounded refresh of the whole warehouse, intended to be scheduled about once a minute."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.lifecycle.sizing import HOT_LIMIT_MB
from ordermill.lifecycle.snapshots import has_current_snapshot, snapshot_if_large
from ordermill.session import run_concurrently
from ordermill.sources.warehouse import Warehouse
from ordermill.star.summaries import refresh_city_kpis
from ordermill.streaming import loaders
from ordermill.streaming.runner import AVAILABLE_NOW

log = logging.getLogger(__name__)


def run_cycle(
    messages: DataFrame, warehouse: Warehouse, threshold_mb: float = HOT_LIMIT_MB
) -> None:
    """Ingest new messages, recompute the city KPIs, and archive the hot table if it is large.

    A failed stage aborts the cycle and propagates its error. The loads share checkpoints with the
    long-running jobs, so a cycle resumes from the last committed offsets. The topic is parsed
    once, unless the warehouse has been loaded by two separate jobs. An unchanged hot table is not
    archived again.
    """

    def run_load(start_query: Callable[..., StreamingQuery]) -> None:
        start_query(messages, warehouse, AVAILABLE_NOW).awaitTermination()

    log.info("Loading unread messages into the hot table and the star schema")
    if loaders.has_separate_loads(warehouse):
        jobs = loaders.start_live_orders, loaders.start_star_schema
        run_concurrently(warehouse.spark, *(partial(run_load, job) for job in jobs))
    else:
        run_load(loaders.start_ingest)
    log.info("Recomputing city KPIs")
    refresh_city_kpis(warehouse)
    if not has_current_snapshot(warehouse):
        snapshot_if_large(warehouse, datetime.now(UTC), threshold_mb)
