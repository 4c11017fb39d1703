"""Quarantine rejected messages with their payload and reason, so none are silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import filter_new_rows
from ordermill.schema import ORDER_MESSAGES, TableSpec
from ordermill.sources.warehouse import Warehouse

QUARANTINE = TableSpec(
    "rejected_messages", f"{ORDER_MESSAGES.ddl}, reason STRING, live_reason STRING"
)


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that fail validation for the fact table.

    ``live_reason`` is the result of the hot table's more lenient validation: ``empty``,
    ``malformed`` or ``missing_key``, or null if the hot table still accepts the message.
    """
    reason = F.col("reason")
    live_reason = F.when(reason.isin("empty", "malformed"), reason).when(
        F.col("order_id").isNull(), "missing_key"
    )
    return parsed.filter(reason.isNotNull()).select(
        "msg_offset",
        "arrived_at",
        "payload",
        "reason",
        live_reason.alias("live_reason"),
    )


def quarantine_backlog(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Quarantine a backlog's rejected messages, skipping offsets that are already stored."""
    table = warehouse[QUARANTINE]
    table.append(
        filter_new_rows(get_rejected_messages(parsed), table.read(), ["msg_offset"])
    )
