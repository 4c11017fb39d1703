"""Helpers for parsing JSON documents in which any field may have the wrong type."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_object(text: Column, ddl: str) -> Column:
    """Parse JSON into a struct with the ``ddl`` schema plus the corrupt record field ``unparsed``.

    A ``STRING`` field accepts any value. If ``ddl`` has only string fields, a non-null ``unparsed``
    therefore means the text is not a JSON object, and any partial result must be discarded.
    """
    return F.from_json(
        text, f"{ddl}, unparsed STRING", {"columnNameOfCorruptRecord": "unparsed"}
    )


def mark_strings(text: Column | str) -> Column:
    """Mark every JSON string, including field names, with a leading space.

    The marker distinguishes ``7`` from ``"7"`` when both are parsed as strings. A space is
    inserted after every quote, which is harmless for closing and escaped quotes.
    """
    return F.regexp_replace(text, "[\"']", "$0 ")


def json_type(marked_value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from a marked document."""
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_number(marked_value: Column, sql_type: str) -> Column:
    """Cast a marked value to a numeric type, returning null if it is quoted or the cast fails."""
    # The parser adds its own quotes around an unquoted NaN or Infinity.
    unquoted = F.btrim(marked_value, F.lit('"'))
    return F.when(~marked_value.startswith(" "), unquoted.try_cast(sql_type))


def json_text(value: Column, marked_value: Column) -> Column:
    """Return ``value`` as text, using ``marked_value`` to detect and unquote a bare NaN."""
    return F.when(marked_value.startswith('"'), F.btrim(value, F.lit('"'))).otherwise(
        value
    )
