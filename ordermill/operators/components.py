"""Connected components of a nearest-neighbour graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import lookup_join
from ordermill.session import checkpointed

_MAX_DOUBLINGS = 64


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each node's component ``root``, given edges from ``node`` to a nullable ``target``.

    Nearest-neighbour edges always lead to a two-node cycle, whose smaller node is the root. Roots
    are found by pointer jumping: each node tracks the furthest edge it has reached, then replaces
    it with the one tracked by that edge's end node. The distance doubles on each iteration, so a
    chain of n nodes takes log2(n) joins.
    """
    root = F.least("link_start", "link_end")
    pointers = checkpointed(
        edges.selectExpr(
            "node", "node AS link_start", "coalesce(target, node) AS link_end"
        )
    )
    for _ in range(_MAX_DOUBLINGS):
        lookup = pointers.select("node", "link_start", "link_end").withColumnRenamed(
            "node", "via"
        )
        current = pointers.select(
            "node", F.col("link_end").alias("via"), root.alias("last_root")
        )
        pointers = checkpointed(lookup_join(current, lookup, "via").drop("via"))
        if pointers.filter(root != F.col("last_root")).isEmpty():
            return pointers.select("node", root.alias("root"))
    raise ValueError("The links contain a cycle of more than two nodes")
