"""Connected components of an arbitrary graph, using iterative join-based contraction.

Each iteration relabels every node with the minimum of itself and its neighbours in hash order, and
updates the edge endpoints to match. Each new hash order removes a constant fraction of the
non-isolated nodes on average, so the number of iterations is logarithmic even for a path graph
(Bögeholz, Brand and Todor, 2020). Each order is used for two iterations, as a star graph needs two
to contract.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the BIGINT edge columns ``a`` and ``b``.

    A component's id is one of its node ids. Adjacency lists are never collected into a single row.
    """
    edges = materialize(edges.select("a", "b"))
    label_mappings = []
    for iteration in count():
        label_mappings.append(
            materialize(_find_min_neighbours(edges, seed=iteration // 2))
        )
        edges = materialize(contract_edges(edges, label_mappings[-1]))
        if edges.isEmpty():
            break
    components = label_mappings.pop()
    while label_mappings:
        components = relabel_nodes(label_mappings.pop(), "component", components)
    return materialize(components)


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    mapped = relabel_nodes(
        relabel_nodes(edges, "a", components), "b", components
    ).filter("a != b")
    return mapped.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(F.col("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("first")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first", hash_node("first")).alias("component")
    )
