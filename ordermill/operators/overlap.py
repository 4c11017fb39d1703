"""Exact item co-occurrence across groups, without a full self-join of large groups.

Pairing all members of a group is quadratic in its size, and most pairs in a large group share no
other group. Each membership of a large group is therefore expanded from its cheaper side, as in
degree-ordered listing of four-cycles (Chiba and Nishizeki, 1985):

- A frequent item (in very many groups) is paired with the other members of the group.
- A rare item (in few groups) has its *groups* paired instead. Two items with the same group pair
  share both groups, so every item pair found this way belongs to the result.

All functions take ``members``: distinct, checkpointed rows of ``group`` and ``item``, both strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import lookup_join, tiled_join
from ordermill.session import checkpointed

# Groups up to this size are paired directly, since the number of pairs per member is bounded.
MAX_SMALL_GROUP_SIZE = 128


def find_cooccurring_pairs(
    members: DataFrame, max_small_size: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` sharing at least two groups, with the ``shared`` count."""
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = checkpointed(group_sizes.filter(F.col("size") > max_small_size))
    if large_groups.isEmpty():
        return _count_cooccurrences(_small_group_pairs(members))

    degrees = (
        members.groupBy("item").agg(F.count("*").alias("degree")).filter("degree > 1")
    )
    with_sizes = lookup_join(members, large_groups, "group").fillna({"size": 0})
    large_members = checkpointed(
        lookup_join(
            with_sizes.filter("size > 0"),
            checkpointed(degrees),
            "item",
            keys_from=members,
        )
        .filter(F.col("degree").isNotNull())
        .withColumn("is_rare", F.col("size") > F.pow("degree", 2))
    )
    small_members = with_sizes.filter("size = 0")
    direct_pairs = _small_group_pairs(small_members).union(
        _frequent_item_pairs(large_members)
    )
    # If both strategies find a pair, the rare-item count is complete and the direct one is partial.
    return (
        _count_cooccurrences(direct_pairs)
        .union(_rare_item_overlaps(large_members.filter("is_rare"), with_sizes))
        .groupBy("item_a", "item_b")
        .agg(F.max("shared").alias("shared"))
    )


def find_min_neighbours(members: DataFrame) -> DataFrame:
    """For each ``item`` that shares a group, return the smallest other item in any of its groups.

    Only the edges between each member and its group's smallest item are needed, in both directions.
    """
    groups = members.groupBy("group").agg(
        F.min("item").alias("leader"), F.count("*").alias("size")
    )
    min_items = checkpointed(groups.filter("size > 1").drop("size"))
    edges = lookup_join(members, min_items, "group").filter(
        F.col("item") != F.col("leader")
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, item, leader, leader, item) AS (item, companion)"
    )
    return symmetric_edges.groupBy("item").agg(F.min("companion").alias("companion"))


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    pair_counts = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("shared"))
    return pair_counts.filter("shared > 1")


def _small_group_pairs(members: DataFrame) -> DataFrame:
    return (
        members.repartition("group")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
        .select(F.posexplode("items").alias("lesser", "item_b"), "items")
        .select(
            F.explode(F.slice("items", 1, F.col("lesser"))).alias("item_a"), "item_b"
        )
    )


def _frequent_item_pairs(members: DataFrame) -> DataFrame:
    """Return a row per large group and pair whose higher-degree item is not rare in that group."""
    sort_key = F.struct("degree", "item")
    frequent = members.filter(~F.col("is_rare")).select("group", sort_key.alias("one"))
    pairs = tiled_join(
        frequent, members.select("group", sort_key.alias("other")), "group"
    )
    return pairs.filter(F.col("one") > F.col("other")).select(
        F.least("one.item", "other.item").alias("item_a"),
        F.greatest("one.item", "other.item").alias("item_b"),
    )


def _rare_item_overlaps(rare_members: DataFrame, members: DataFrame) -> DataFrame:
    """Find pairs of items that are both rare in their largest shared group and share another group.

    Under that largest group, the join emits one row for each of the pair's other shared groups.
    """
    sort_key = F.struct("size", "group")
    larger_groups = rare_members.select("item", sort_key.alias("larger"))
    group_pairs = checkpointed(
        tiled_join(
            larger_groups, members.select("item", sort_key.alias("smaller")), "item"
        )
        .filter(F.col("larger") > F.col("smaller"))
        .select(
            "item",
            "larger",
            F.to_json(F.array("larger.group", "smaller.group")).alias("both"),
        )
    )
    left = group_pairs.select("both", "larger", F.col("item").alias("item_a"))
    right = group_pairs.select("both", F.col("item").alias("item_b"))
    return (
        tiled_join(left, right, "both")
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b", "larger")
        .agg((F.count("*") + 1).alias("shared"))
        .drop("larger")
    )
