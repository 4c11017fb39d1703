"""Recover quarantined messages that can be repaired unambiguously."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.documents import json_number, mark_strings, parse_json_object
from ordermill.ingest.parsing import (
    MARKED_DDL,
    NUMBER_FIELDS,
    TEXTS_DDL,
    is_incomplete,
    extract_valid_fields,
)
from ordermill.ingest.quarantine import QUARANTINE
from ordermill.operators.dedup import filter_new_rows
from ordermill.schema import FACT_ORDERS, ORDER_FIELDS
from ordermill.session import cached
from ordermill.sources.warehouse import Warehouse

# The leading space matches the marker that mark_strings adds to every string.
_QUOTED_NUMBER_PATTERN = r"^ (-?[0-9]+(?:\.[0-9]{1,2})?)\z"


def repair_orders(rejected: DataFrame) -> DataFrame:
    """Return ``msg_offset`` and the order fields of messages that are clean after repair.

    Repairs unwrap single-object arrays, unquote plain numbers with up to two decimal places,
    and cast whole-number quantities such as ``2.0`` to integers.
    """
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    unwrapped = F.when(
        F.json_array_length(text) == 1, F.regexp_replace(text, r"^\s*\[", "")
    )
    document = F.coalesce(unwrapped, text)
    parsed_structs = F.struct(
        parse_json_object(document, TEXTS_DDL).alias("texts"),
        F.from_json(mark_strings(document), MARKED_DDL).alias("marked"),
    )
    return (
        rejected.select("msg_offset", F.inline(F.array(parsed_structs)))
        .filter("texts.unparsed IS NULL")
        .select(
            "msg_offset",
            *extract_valid_fields(F.col("texts"), _repair_fields(F.col("marked"))),
        )
        .filter(~is_incomplete())
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Move repairable messages from quarantine to the fact table and return the new facts.

    Inserts are deduplicated by ``msg_offset``, so retrying a run that failed before updating the
    quarantine table does not create duplicates.
    """
    fact_table = warehouse[FACT_ORDERS]
    label = f"replay-{uuid.uuid4()}"

    def move_repaired_to_facts(rejected: DataFrame) -> DataFrame:
        with cached(repair_orders(rejected)) as repaired:
            new_facts = filter_new_rows(
                repaired.distinct(), fact_table.read(), ["msg_offset"]
            )
            fact_table.append(
                new_facts.withColumn("loaded_at", F.current_timestamp()), label
            )
        return rejected.join(repaired.select("msg_offset"), "msg_offset", "left_anti")

    warehouse[QUARANTINE].rewrite(move_repaired_to_facts)
    return fact_table.read_write(label)


def _repair_fields(marked: Column) -> Column:
    values = {name: marked[f" {name}"] for name in ORDER_FIELDS}
    values |= {
        name: F.regexp_replace(values[name], _QUOTED_NUMBER_PATTERN, "$1")
        for name in NUMBER_FIELDS
    }
    quantity = json_number(values["quantity"], "DOUBLE")
    int_quantity = F.when(
        quantity == F.rint(quantity), quantity.try_cast("int").cast("string")
    )
    values["quantity"] = F.coalesce(int_quantity, values["quantity"])
    return F.struct(*(value.alias(f" {name}") for name, value in values.items()))
