"""Recommend products to each customer using association rules, with best sellers as a fallback.

A basket's *anchor product* is the one that appears in the most baskets. Every other product in the
basket is paired with it in both directions, and the pair weights sum to 1 per direction. Every
purchase contributes, training is linear in the number of orders, and very large baskets from shared
accounts do not dominate.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.analytics.baskets import get_basket_items
from ordermill.functions.times import filter_valid_order_times
from ordermill.operators.running import (
    with_range_buckets,
    sum_before,
    with_running_aggregates,
)
from ordermill.operators.skew import repartitioned_join, lookup_join
from ordermill.session import checkpointed

# Weight applied to a product's share of all purchases when computing its score.
POPULARITY_WEIGHT = 2
# Added to a product's total pair weight so one chance co-occurrence cannot give high confidence.
_PRIOR_WEIGHT = 20
_RANKS_PER_ROW = 32
_CANDIDATES_PER_TASK = 1_000_000
# Customers needing more candidates per list than this are salted across tasks to avoid skew.
_DEPTH_FOR_ONE_TASK = 200
_BEST_SELLERS = "best sellers"


def recommend_products(facts: DataFrame, cutoff: date, count: int = 5) -> DataFrame:
    """Rank the top ``count`` products that each customer had not ordered before ``cutoff``.

    A product's score is its popularity plus the highest confidence of any rule leading to it from
    the customer's purchases. Ties go to the lowest id. The result matches scoring all products.
    """
    history = filter_valid_order_times(facts).filter(F.col("order_date") < cutoff)
    customer_products = checkpointed(
        history.select("customer_id", "product_id").distinct()
    )
    popularity_score = (
        POPULARITY_WEIGHT * F.count("*") / max(customer_products.count(), 1)
    )
    popularity = checkpointed(
        customer_products.groupBy("product_id").agg(popularity_score.alias("score"))
    )
    candidate_lists = (
        lookup_join(
            _build_association_rules(get_basket_items(history)),
            popularity,
            "product_id",
        )
        .select(
            "product_id",
            F.col("confidence") + F.col("score"),
            _related_list_key("source"),
        )
        .union(popularity.withColumn("list", F.lit(_BEST_SELLERS)))
        .toDF("product_id", "score", "list")
    )

    # For a customer with n products, the top n + ``count`` of any list include ``count`` new ones.
    fetch_limits = checkpointed(
        customer_products.groupBy("customer_id").agg(
            (F.count("*") + count).alias("wanted")
        )
    )
    purchases = lookup_join(customer_products, fetch_limits, "customer_id")
    requests = fetch_limits.withColumn("list", F.lit(_BEST_SELLERS)).union(
        purchases.select(*fetch_limits.columns, _related_list_key("product_id"))
    )
    candidates, num_partitions = _fetch_top_candidates(requests, candidate_lists)
    needs_salting = F.isnull("customer_id") | (F.col("wanted") > _DEPTH_FOR_ONE_TASK)
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        purchases.withColumn("is_owned", F.lit(True))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("part", F.when(needs_salting, F.hash("product_id")))
        .repartition(num_partitions, "customer_id", "part")
        .groupBy("customer_id", "part", "product_id")
        .agg(F.max("score").alias("score"), F.count("is_owned").alias("owned"))
        .filter("owned = 0")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(F.col("position") <= count)
    )


def _related_list_key(product_col: str) -> Column:
    return F.concat(F.lit("after "), product_col)


def _build_association_rules(basket_items: DataFrame) -> DataFrame:
    """Return association rules from ``source`` to ``product_id``, with their ``confidence``."""
    item_support = checkpointed(
        basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    )
    # Use decimal weights so that sums do not depend on the order of addition.
    weight = (
        F.try_divide(F.lit(1), F.count("*") - 1).cast("DECIMAL(13, 12)").alias("weight")
    )
    anchor_item = F.max(F.struct("baskets", "item"))["item"].alias("main")
    baskets = (
        lookup_join(basket_items, item_support, "item")
        .groupBy("group")
        .agg(anchor_item, weight)
    )
    pair_weights = checkpointed(
        lookup_join(basket_items, checkpointed(baskets.dropna()), "group")
        .filter("item != main")
        .selectExpr(
            "stack(2, item, main, main, item) AS (source, product_id)", "weight"
        )
        .groupBy("source", "product_id")
        .agg(F.sum("weight").alias("weight"))
    )
    source_totals = checkpointed(
        pair_weights.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    confidence = F.col("weight").cast("double") / (F.col("total") + _PRIOR_WEIGHT)
    return lookup_join(pair_weights, source_totals, "source").withColumn(
        "confidence", confidence
    )


def _fetch_top_candidates(
    requests: DataFrame, candidate_lists: DataFrame
) -> tuple[DataFrame, int]:
    """Return the top ``wanted`` products from each request's ``list``, and the partition count.

    Candidates are joined in small chunks and exploded last. They are counted up front so that more
    candidates produce more partitions rather than larger ones.
    """
    order_cols = ["cost", "product_id"]
    chunk_key = F.concat_ws(" ", F.floor(F.col("rank") / _RANKS_PER_ROW), "list").alias(
        "stretch"
    )
    bucketed = with_range_buckets(
        candidate_lists.withColumn("cost", -F.col("score")), ["list", *order_cols]
    )
    ranked = with_running_aggregates(
        bucketed, ["list"], order_cols, F.col("range"), rank=sum_before(F.lit(1))
    )
    entries = F.sort_array(F.collect_list(F.struct("rank", "product_id", "score")))
    chunks = checkpointed(ranked.groupBy(chunk_key).agg(entries.alias("entries")))
    list_lengths = checkpointed(bucketed.groupBy("list").count())

    fetch_limit = F.least("wanted", "count")
    slice_length = (
        F.least(fetch_limit - F.col("rank"), F.lit(_RANKS_PER_ROW))
        .cast("int")
        .alias("taken")
    )
    chunk_requests = checkpointed(
        lookup_join(requests, list_lengths, "list")
        .filter("count > 0")
        .withColumn(
            "rank",
            F.explode(F.sequence(F.lit(0), fetch_limit - 1, F.lit(_RANKS_PER_ROW))),
        )
        .select("customer_id", "wanted", chunk_key, slice_length)
    )
    num_candidates = chunk_requests.agg(F.zeroifnull(F.sum("taken"))).first()[0]
    parallelism = candidate_lists.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_candidates / _CANDIDATES_PER_TASK))
    top_entries = F.inline(F.slice("entries", 1, F.col("taken")))
    candidates = repartitioned_join(
        chunk_requests, chunks, "stretch", num_partitions
    ).select("customer_id", "wanted", top_entries)
    return candidates.drop("rank"), num_partitions
