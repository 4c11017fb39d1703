"""Market basket analysis.

Each order has a single product, so a *basket* is the set of products ordered by one customer to
one city within one clock hour. Shared accounts produce very large baskets, which are not excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import HOUR, period_number, filter_valid_order_times
from ordermill.operators.components import find_component_roots
from ordermill.operators.overlap import find_cooccurring_pairs, find_min_neighbours
from ordermill.operators.skew import lookup_join
from ordermill.session import checkpointed, run_concurrently


def get_basket_items(orders: DataFrame) -> DataFrame:
    """Return distinct, checkpointed pairs of basket key (``group``) and product id (``item``)."""
    # Length-prefix the customer id so that different baskets never get the same key.
    key_parts = (
        period_number("order_ts", HOUR),
        F.length("customer_id"),
        "customer_id",
        "city",
    )
    basket_items = filter_valid_order_times(orders).select(
        F.concat_ws(":", *key_parts).alias("group"), F.col("product_id").alias("item")
    )
    return checkpointed(basket_items.distinct())


def compute_product_pair_lift(orders: DataFrame) -> DataFrame:
    """Compute the lift of product pairs that co-occur in at least two baskets."""
    basket_items = get_basket_items(orders)
    pairs, support, total_baskets = run_concurrently(
        orders.sparkSession,
        lambda: checkpointed(find_cooccurring_pairs(basket_items)),
        lambda: checkpointed(basket_items.groupBy("item").count()),
        lambda: basket_items.select("group").distinct().count(),
    )
    joined = pairs
    for side in ("a", "b"):
        join_key = f"item_{side}"
        joined = lookup_join(
            joined, support.toDF(join_key, f"baskets_{side}"), join_key, keys_from=pairs
        )
    return joined.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("basket_count"),
        (
            F.col("shared") / F.col("baskets_a") * total_baskets / F.col("baskets_b")
        ).alias("lift"),
    )


def find_top_co_purchases(basket_items: DataFrame) -> DataFrame:
    """Find each product's most frequent co-purchase, breaking ties by lowest id.

    Products with identical basket sets are deduplicated by a 128-bit digest of the set. Only the
    canonical product (lowest id) is paired with other products; its duplicates reuse the result.
    """
    digest = F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2))
    )
    item_digests = checkpointed(
        basket_items.groupBy("item").agg(
            digest.alias("digest"), F.count("*").alias("baskets")
        )
    )
    canonical_ids = checkpointed(
        item_digests.groupBy("digest").agg(F.min("item").alias("leader"))
    )
    item_mapping = lookup_join(item_digests, canonical_ids, "digest")
    duplicates = checkpointed(
        item_mapping.filter("item != leader").select("item", "leader", "baskets")
    )
    deduped = (
        lookup_join(basket_items, duplicates, "item")
        .filter("leader IS NULL")
        .select(basket_items.columns)
    )
    top_matches = _select_top_candidate(
        _find_co_purchase_candidates(checkpointed(deduped))
    ).withColumnRenamed("item", "leader")
    duplicate_pairs = duplicates.selectExpr(
        "stack(2, item, leader, leader, item) AS (item, companion)", "baskets AS shared"
    )
    propagated = lookup_join(item_mapping, checkpointed(top_matches), "leader").select(
        duplicate_pairs.columns
    )
    return (
        _select_top_candidate(duplicate_pairs.union(propagated))
        .drop("shared")
        .toDF("product_id", "best_partner")
    )


def build_affinity_groups(orders: DataFrame) -> DataFrame:
    """Find connected components of the top co-purchase graph, labelled by lowest product id."""
    edges = checkpointed(find_top_co_purchases(get_basket_items(orders)))
    roots = find_component_roots(edges.toDF("node", "target")).toDF(
        "product_id", "root"
    )
    components = roots.groupBy("root").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return edges.join(
        lookup_join(roots, checkpointed(components), "root").drop("root"), "product_id"
    )


def _find_co_purchase_candidates(basket_items: DataFrame) -> DataFrame:
    """Return the co-purchase candidates for each item.

    Among neighbours that share only one basket with the item, only the lowest id is needed.
    """
    frequent_pairs = find_cooccurring_pairs(basket_items).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, companion)", "shared"
    )
    min_neighbours = find_min_neighbours(basket_items).withColumn("shared", F.lit(1))
    defaults = basket_items.select("item", F.lit(0).alias("shared"))
    return frequent_pairs.unionByName(min_neighbours).unionByName(
        defaults, allowMissingColumns=True
    )


def _select_top_candidate(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("item").agg(
        F.min_by("companion", F.struct(-F.col("shared"), "companion")).alias(
            "companion"
        ),
        F.max("shared").alias("shared"),
    )
