"""Data quality profiling for the hot table, which accepts arbitrary values from producers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.documents import json_type, mark_strings
from ordermill.schema import ORDER_FIELDS, TEXT_FIELDS

_JSON_MAP_TYPE = "MAP<STRING, STRING>"


def profile_fields(orders: DataFrame) -> DataFrame:
    """Count nulls, blank strings, negative numbers and exact distinct values per order field."""
    stack_args = ", ".join(
        (
            f"'{name}', {name}, NULL"
            if name in TEXT_FIELDS
            else f"'{name}', NULL, double({name})"
        )
        for name in ORDER_FIELDS
    )
    value_counts = (
        orders.selectExpr(
            f"stack({len(ORDER_FIELDS)}, {stack_args}) AS (field_name, text, number)"
        )
        .groupBy("field_name", "text", "number")
        .count()
    )
    # Placeholder rows ensure that every field is reported, even for an empty table.
    placeholders = orders.sparkSession.range(1).select(
        F.explode(F.lit(list(ORDER_FIELDS))).alias("field_name")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    is_null = F.col("text").isNull() & F.col("number").isNull()
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_rows_where(F.trim("text") == "").alias("blank_count"),
            count_rows_where(F.col("number") < 0).alias("negative_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )


def find_extra_fields(orders: DataFrame) -> DataFrame:
    """Count top-level ``raw_json`` fields that are not in the order schema, by name and JSON type.

    All documents are parsed for field names; only those with extra fields are reparsed for types.
    """
    # The parser keeps duplicate keys. Reverse the arrays so the last occurrence takes precedence.
    field_names = F.reverse(F.map_keys(F.from_json("raw_json", _JSON_MAP_TYPE)))
    marked_values = F.reverse(
        F.map_values(F.from_json(mark_strings("raw_json"), _JSON_MAP_TYPE))
    )
    marked_value = F.get(
        "texts", (F.array_position("names", F.col("field_name")) - 1).cast("int")
    )
    return (
        orders.withColumn("names", field_names)
        .withColumn("extras", F.array_except("names", F.lit(list(ORDER_FIELDS))))
        .withColumn("texts", F.when(F.size("extras") > 0, marked_values))
        .withColumn("field_name", F.explode_outer("extras"))
        .filter(F.col("field_name").isNotNull())
        .groupBy("field_name", json_type(marked_value).alias("json_type"))
        .agg(F.count("*").alias("order_count"))
    )
