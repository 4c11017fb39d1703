"""Parse message payloads into typed order fields and assign rejection reasons to invalid ones.

A payload must be a UTF-8 JSON object. Single quotes, bare ``NaN`` or ``Infinity`` and text after
the closing brace are tolerated. A field is *valid* if it is present, non-null and correctly typed:
any value for text, an unquoted 32-bit integer for the quantity, and an unquoted finite number
with magnitude below ``MONEY_LIMIT`` for money. Invalid fields become null. A number in a text field
is normalized to its shortest form, so ``7.50`` becomes ``7.5``.

A *clean* message has 17 valid fields and is loaded into the fact table. A *storable* message has
an order id and is eligible for the hot table.
"""

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.documents import (
    json_number,
    json_text,
    mark_strings,
    parse_json_object,
)
from ordermill.functions.money import MONEY_LIMIT
from ordermill.schema import (
    MONEY_FIELDS,
    ORDER_FIELDS,
    ORDER_TYPES,
    TEXT_FIELDS,
    order_ddl,
)
from ordermill.sources.topics import with_arrival

NUMBER_FIELDS = ("quantity", *MONEY_FIELDS)

# Potentially invalid orders are parsed twice with all-string schemas: text fields from the original
# document, and numeric fields from the marked document, whose field names start with a space.
TEXTS_DDL = order_ddl(TEXT_FIELDS)
MARKED_DDL = ", ".join(f"` {name}` STRING" for name in ORDER_FIELDS)


def extract_valid_fields(texts: Column, marked: Column) -> list[Column]:
    """Extract the 17 typed fields from ``TEXTS_DDL`` and ``MARKED_DDL`` structs."""
    fields = _extract_typed_fields(texts, marked)
    fields |= {
        name: F.when(_in_range(fields[name]), fields[name]) for name in MONEY_FIELDS
    }
    return [fields[name].alias(name) for name in ORDER_FIELDS]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``arrival``, the 17 order fields and ``reason``, which is null for a clean message.

    Rejection reasons, in order of precedence, are ``empty``, ``malformed``, ``type_mismatch``,
    ``incomplete`` (a field is missing, null or NaN) and ``out_of_range``.
    """
    messages = with_arrival(messages)
    # The single-row generator stops Catalyst from inlining the parsing into downstream filters.
    return (
        messages.withColumn("typed", parse_json_object(_payload_text(), order_ddl()))
        .withColumn("checked", _validate_order())
        .selectExpr(*messages.columns, "inline(array(checked))")
    )


def filter_clean_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages whose 17 fields are all valid."""
    return parsed.filter(F.col("reason").isNull())


def filter_storable_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that have an order id."""
    return parsed.filter(F.col("order_id").isNotNull())


def is_incomplete() -> Column:
    """Check if any of a row's 17 order fields is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in ORDER_FIELDS))


def _payload_text() -> Column:
    return F.try_validate_utf8(F.col("payload").cast("string"))


@cache
def _validate_order() -> Column:
    """Build a struct of valid fields and the rejection reason from ``payload`` and ``typed``.

    Clean messages take the fast path through ``typed``. Only the few remaining ones are reparsed
    to diagnose the error. This slow path runs in a lambda to exclude it from codegen, since the
    generated code would otherwise be too large for the JVM to compile.
    """
    typed = F.col("typed")
    is_clean = ~_any(
        [
            typed["unparsed"].isNotNull(),
            *(F.isnull(typed[name]) for name in NUMBER_FIELDS),
            *(~typed[name].startswith('"').eqNullSafe(False) for name in TEXT_FIELDS),
            *(~_in_range(typed[name]) for name in MONEY_FIELDS),
        ]
    )
    clean_order = F.struct(
        *(f"typed.{name}" for name in ORDER_FIELDS), F.lit(None).alias("reason")
    )
    reparsed = F.zip_with(
        F.array(parse_json_object(_payload_text(), TEXTS_DDL)),
        F.array(F.from_json(mark_strings(_payload_text()), MARKED_DDL)),
        _salvage_order,
    )
    return F.when(is_clean, clean_order).otherwise(reparsed[0])


def _salvage_order(texts: Column, marked: Column) -> Column:
    is_object = F.isnotnull(texts) & F.isnull(texts["unparsed"])
    parsed_order = F.struct(
        *extract_valid_fields(texts, marked),
        _rejection_reason(texts, marked).alias("reason"),
    )
    is_blank = F.coalesce(F.col("payload").cast("string"), F.lit("")).rlike(r"^\s*\z")
    null_order = F.struct(
        *(F.lit(None).alias(name) for name in ORDER_FIELDS),
        F.when(is_blank, "empty").otherwise("malformed").alias("reason"),
    )
    return F.when(is_object, parsed_order).otherwise(null_order)


def _extract_typed_fields(texts: Column, marked: Column) -> dict[str, Column]:
    numbers = {
        name: json_number(marked[f" {name}"], ORDER_TYPES[name])
        for name in NUMBER_FIELDS
    }
    return {
        name: json_text(texts[name], marked[f" {name}"]) for name in TEXT_FIELDS
    } | numbers


def _rejection_reason(texts: Column, marked: Column) -> Column:
    fields = _extract_typed_fields(texts, marked)
    amounts = [fields[name] for name in MONEY_FIELDS]
    type_mismatches = (
        F.isnull(fields[name]) & F.isnotnull(marked[f" {name}"])
        for name in NUMBER_FIELDS
    )
    return (
        F.when(_any(type_mismatches), "type_mismatch")
        .when(
            _any([*map(F.isnull, fields.values()), *map(F.isnan, amounts)]),
            "incomplete",
        )
        .when(_any(~_in_range(amount) for amount in amounts), "out_of_range")
    )


def _in_range(amount: Column) -> Column:
    return F.abs(amount) < MONEY_LIMIT


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
