"""Compare skew-resistant operators with brute force, using low thresholds to cover every path."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.analytics.baskets import find_top_co_purchases
from ordermill.operators.components import find_component_roots
from ordermill.operators.overlap import find_cooccurring_pairs, find_min_neighbours
from ordermill.operators.ranks import ceiling_rank, values_at_ranks
from ordermill.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from ordermill.operators.skew import (
    repartitioned_join,
    find_hot_keys,
    lookup_join,
    tiled_join,
)
from tests.support import make_df, rows_of


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def skewed(spark, dice):
    keys = ["hot"] * 200 + [f"k{dice.randrange(150)}" for _ in range(400)] + [None] * 30
    return make_df(spark, "key STRING, n INT", [(key, n) for n, key in enumerate(keys)])


def test_find_hot_keys(skewed):
    assert find_hot_keys(skewed, "key") == ["hot"]
    assert find_hot_keys(skewed.limit(0), "key") == []


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_lookup_join_matches_left_join_for_both_strategies(
    spark, skewed, broadcast_limit
):
    entries = [("hot", -1), *((f"k{n}", n) for n in range(100))]
    lookup_df = make_df(spark, "key STRING, value INT", entries)
    joined = lookup_join(skewed.repartition(4), lookup_df, "key", broadcast_limit)
    assert rows_of(joined) == rows_of(skewed.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_tiled_join_matches_inner_join(skewed, tile_rows):
    right_df = skewed.filter("n % 5 = 0").toDF("key", "m")
    joined = tiled_join(skewed, right_df, "key", tile_rows)
    assert rows_of(joined) == rows_of(skewed.join(right_df, "key"))


def test_running_aggregates_are_independent_of_block_boundaries(spark, dice):
    series = {
        key: [dice.choice([None, None, *range(-9, 9)]) for _ in range(40)]
        for key in "abc"
    }
    series["a"][:10] = [None] * 10
    rows = [
        (key, n, value)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    value = F.col("value")
    actual = with_running_aggregates(
        make_df(spark, "key STRING, n INT, value INT", rows),
        keys=["key"],
        order=["n"],
        block=F.expr("CASE key WHEN 'a' THEN n div 4 WHEN 'b' THEN n END"),
        total=sum_before(value),
        greatest=max_before(value),
        least=min_after(value),
    )

    def reference_aggregates(key, n):
        before = [value for value in series[key][:n] if value is not None]
        after = [value for value in series[key][n + 1 :] if value is not None]
        return sum(before), max(before, default=None), min(after, default=None)

    assert rows_of(actual) == [
        (key, n, value, *reference_aggregates(key, n)) for key, n, value in rows
    ]


def test_values_at_ranks_are_exact(spark, dice):
    groups = {
        "single": [5],
        "tied": [7] * 50 + [0] * 50,
        "one band": [10**15 + dice.randrange(40) for _ in range(101)],
        "wide": [
            dice.choice((-1, 1)) * dice.randrange(10 ** (n % 18)) for n in range(300)
        ],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    percentiles = (1, 50, 95, 100)
    ranks = {f"p{p}": ceiling_rank(p, 100) for p in percentiles}
    actual = values_at_ranks(
        make_df(spark, "name STRING, v BIGINT", rows), ["name"], "v", ranks
    )
    assert rows_of(actual) == sorted(
        (
            name,
            *(sorted(values)[(len(values) * p + 99) // 100 - 1] for p in percentiles),
        )
        for name, values in groups.items()
    )


def test_repartitioned_join_is_correct_and_balanced_with_hot_key(spark):
    df = spark.range(4000).selectExpr(
        "if(id < 2000, 0, nullif(id % 500, 7)) AS key", "id"
    )
    lookup_df = spark.range(450).selectExpr("id AS key", "-id AS value")
    joined = repartitioned_join(df, lookup_df, "key", tasks=20)
    assert rows_of(joined) == rows_of(df.join(lookup_df, "key"))
    assert (
        max(Counter(rows_of(joined.select(F.spark_partition_id()))).values())
        < 2 * 4000 / 20
    )


def make_members_df(spark, groups):
    rows = [(f"g{n}", item) for n, items in enumerate(groups) for item in items]
    return make_df(spark, "group STRING, item STRING", rows)


@pytest.fixture
def groups(dice):
    sizes = [1, 1, *[2, 3, 5] * 15, 20, 40, 40, 120, 300]
    return [
        {f"i{int(400 * dice.random() ** 3)}" for _ in range(size)} for size in sizes
    ]


@pytest.mark.parametrize("small_group", [1, 4, 30, 1000])
def test_cooccurring_pairs_match_brute_force_for_all_strategies(
    spark, groups, small_group
):
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    actual = find_cooccurring_pairs(make_members_df(spark, groups), small_group)
    assert rows_of(actual) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )


def test_cooccurring_pairs_avoid_pair_explosion_for_large_groups(spark):
    """Enumerating all item pairs in these groups would produce ten billion rows."""
    first, second = (
        {f"i{n}" for n in range(start, start + 100_000)} for start in (0, 99_998)
    )
    actual = find_cooccurring_pairs(
        make_members_df(spark, [first, second, {"i1", "i2"}])
    )
    assert rows_of(actual) == [("i1", "i2", 2), ("i99998", "i99999", 2)]


def test_co_purchases_avoid_pair_explosion_for_identical_baskets(spark):
    """Enumerating product pairs in these two identical baskets would produce 200 million rows."""
    basket = {f"i{n:05}" for n in range(20_000)}
    actual = dict(
        rows_of(
            find_top_co_purchases(
                make_members_df(spark, [basket, basket, {"i00007", "i00009"}])
            )
        )
    )
    overrides = {"i00000": "i00001", "i00007": "i00009", "i00009": "i00007"}
    assert actual == dict.fromkeys(basket, "i00000") | overrides


def test_min_neighbours_match_brute_force(spark, groups):
    neighbours = defaultdict(set)
    for items in groups:
        for item in items:
            neighbours[item] |= items - {item}
    expected = sorted(
        (item, min(others)) for item, others in neighbours.items() if others
    )
    assert rows_of(find_min_neighbours(make_members_df(spark, groups))) == expected


def test_component_roots_are_resolved_for_long_chains(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(100)] + [("c100", "c099")]
    star = [(f"s{n}", "hub") for n in range(5)] + [("hub", "s3")]
    edges = make_df(
        spark, "node STRING, target STRING", [*chain, *star, ("alone", None)]
    )
    expected = {node: "c099" for node, _ in chain} | {node: "hub" for node, _ in star}
    assert dict(rows_of(find_component_roots(edges))) == expected | {"alone": "alone"}
