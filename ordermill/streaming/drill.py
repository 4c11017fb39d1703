"""A drill that verifies exactly-once recovery of a partially written batch on real storage."""

import logging
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from ordermill.schema import KPI_LOG, STAR_TABLES
from ordermill.sources.topics import FileTopic, split_by_offset_range
from ordermill.sources.warehouse import Warehouse, create_empty_warehouse
from ordermill.streaming.loaders import start_star_schema
from ordermill.streaming.runner import AVAILABLE_NOW

log = logging.getLogger(__name__)

# No file system supports this URI scheme, so a table at this path fails on first access.
_UNREACHABLE_PATH = "unreachable://outage"


def run_recovery_drill(backlog: DataFrame) -> Warehouse:
    """Load messages into a new warehouse with a simulated outage, and return the warehouse.

    The first half of the offsets loads normally. The KPI log is unreachable for the second half,
    so the job fails with that batch's facts written but its KPIs missing. The job is restarted,
    then run once more with no new input. Raises if a table has an unexpected number of writes.
    """
    spark = backlog.sparkSession
    warehouse = create_empty_warehouse(spark)
    faulty_warehouse = Warehouse(
        spark, warehouse.root, {KPI_LOG.name: _UNREACHABLE_PATH}
    )
    inbox = FileTopic(warehouse.location("inbox"))
    first_half, second_half = split_by_offset_range(backlog, 2)

    def run_load(target: Warehouse) -> None:
        start_star_schema(inbox.stream(spark), target, AVAILABLE_NOW).awaitTermination()

    first_half.write.parquet(inbox.path)
    run_load(warehouse)

    second_half.write.mode("append").parquet(inbox.path)
    log.info(
        "Cutting off the KPI log; the stream error that follows is part of the drill"
    )
    with suppress(StreamingQueryException):
        run_load(faulty_warehouse)
    _verify_batch_counts(warehouse, in_kpi_log=1, elsewhere=2)

    for _ in ("restart", "idle start"):
        run_load(warehouse)
        _verify_batch_counts(warehouse, in_kpi_log=2, elsewhere=2)
    return warehouse


def _verify_batch_counts(warehouse: Warehouse, in_kpi_log: int, elsewhere: int) -> None:
    for spec in STAR_TABLES:
        expected = in_kpi_log if spec == KPI_LOG else elsewhere
        actual = warehouse[spec].last_append()
        if actual != expected:
            raise RuntimeError(
                f"The drill failed: {spec.name} has {actual} writes, not {expected}"
            )
