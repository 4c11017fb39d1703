"""Data quality checks for the star schema: key integrity, duplicates, spelling and completeness.

The schema itself enforces none of these. Tables are compared with a union and a single aggregation
instead of a join. Duplicate keys are then combined map-side, avoiding fan-out and reducer skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import money_sum, to_double_or_zero
from ordermill.ingest.parsing import is_incomplete
from ordermill.operators.dedup import row_digest
from ordermill.operators.skew import lookup_join
from ordermill.schema import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_FIELDS, TableSpec
from ordermill.session import checkpointed
from ordermill.star.dimensions import DIMENSION_FIELDS


def find_key_violations(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find customer and product keys that are unused or would drop or duplicate facts in a join."""
    key_counts = (
        _key_counts(facts, customers, DIM_CUSTOMERS),
        _key_counts(facts, products, DIM_PRODUCTS),
    )
    violation = (
        F.when(F.col("dim_rows") == 0, "missing")
        .when(F.col("fact_rows") == 0, "unused")
        .when(F.col("distinct_values") > 1, "conflicting")
        .when(F.col("dim_rows") > 1, "repeated")
    )
    return (
        reduce(DataFrame.unionByName, key_counts)
        .withColumn("problem", violation)
        .filter(F.col("problem").isNotNull())
        .select(
            "dimension",
            "key_value",
            "problem",
            "fact_rows",
            "dim_rows",
            "distinct_values",
        )
    )


def reconcile_orders(live_orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile the hot table against the fact table, returning one row per order.

    ``verdict`` is the first status that applies: ``fact_only``, ``incomplete`` (no fact because a
    field is null), ``live_only``, ``differs``, ``repeated`` or ``match``.
    """
    digest = row_digest(FACT_FIELDS).alias("digest")
    amount = F.col("total_amount")
    combined = live_orders.select(
        "order_id",
        digest,
        amount.alias("live_amount"),
        is_incomplete().alias("is_incomplete"),
    ).unionByName(
        facts.select(
            "order_id",
            digest,
            amount.alias("fact_amount"),
            F.lit(True).alias("is_fact"),
        ),
        allowMissingColumns=True,
    )
    fact_count = F.count("is_fact")
    status = (
        F.when(fact_count == F.count("*"), "fact_only")
        .when((fact_count == 0) & F.bool_or("is_incomplete"), "incomplete")
        .when(fact_count == 0, "live_only")
        .when(F.min("digest") != F.max("digest"), "differs")
        .when(fact_count > 1, "repeated")
        .otherwise("match")
    )
    return combined.groupBy("order_id").agg(
        status.alias("verdict"),
        fact_count.alias("fact_rows"),
        money_sum("live_amount").alias("live_revenue"),
        money_sum("fact_amount").alias("fact_revenue"),
    )


def summarise_reconciliation(live_orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate order count, fact count and each side's revenue by ``reconcile_orders`` status."""
    return (
        reconcile_orders(live_orders, facts)
        .groupBy("verdict")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("fact_rows").alias("fact_rows"),
            to_double_or_zero(F.sum("live_revenue")).alias("live_revenue"),
            to_double_or_zero(F.sum("fact_revenue")).alias("fact_revenue"),
        )
    )


def count_duplicates_per_batch(facts: DataFrame) -> DataFrame:
    """Count each load batch's fact rows and those that duplicate an order from an earlier batch.

    A ``repeated_share`` near 1 indicates a restart that replayed the topic. ``repeated_revenue``
    is the amount by which the batch inflated the KPIs.
    """
    loads = facts.groupBy("order_id", "loaded_at").agg(
        F.count("*").alias("rows"), money_sum("total_amount").alias("revenue")
    )
    reloaded_orders = (
        loads.groupBy("order_id")
        .agg(F.min("loaded_at").alias("first_load"), F.count("*").alias("loads"))
        .filter("loads > 1")
    )

    def sum_duplicates(measure: str) -> Column:
        is_duplicate = F.col("loaded_at") > F.col("first_load")
        return F.zeroifnull(F.sum(F.when(is_duplicate, F.col(measure))))

    return (
        lookup_join(loads, checkpointed(reloaded_orders), "order_id")
        .groupBy("loaded_at")
        .agg(
            F.sum("rows").alias("fact_rows"),
            sum_duplicates("rows").alias("repeated_rows"),
            (sum_duplicates("rows") / F.sum("rows")).alias("repeated_share"),
            to_double_or_zero(sum_duplicates("revenue")).alias("repeated_revenue"),
        )
    )


def find_city_variants(facts: DataFrame) -> DataFrame:
    """Find spelling variants that split a city's KPIs, each with the most common spelling.

    Spellings are variants if they differ only in case, leading or trailing spaces, or Unicode form.
    """
    city_key = F.collate(F.trim("city"), "UNICODE_CI")
    city_window = Window.partitionBy("country", city_key).orderBy(
        F.desc("order_count"), "city"
    )
    return (
        facts.groupBy("country", "city")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("revenue"),
        )
        .withColumn("usual_spelling", F.first("city").over(city_window))
        .filter(F.col("city") != F.col("usual_spelling"))
        .select(
            "country",
            "city",
            "usual_spelling",
            "order_count",
            F.col("revenue").cast("double"),
        )
    )


def _key_counts(facts: DataFrame, dim_df: DataFrame, dimension: TableSpec) -> DataFrame:
    key_col, value_col = DIMENSION_FIELDS[dimension]
    combined = facts.select(key_col, F.lit(True).alias("is_fact")).unionByName(
        dim_df.select(key_col, F.lit(False).alias("is_fact"), value_col),
        allowMissingColumns=True,
    )
    return combined.groupBy(F.col(key_col).alias("key_value")).agg(
        F.lit(dimension.name).alias("dimension"),
        F.count_if("is_fact").alias("fact_rows"),
        F.count_if(~F.col("is_fact")).alias("dim_rows"),
        F.count_distinct(value_col).alias("distinct_values"),
    )
