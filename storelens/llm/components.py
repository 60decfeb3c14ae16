"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.tables import TableStore


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Each round sends every node to the first of itself and its neighbours, then replaces links by those between the nodes that remain.
    Nodes that go are never looked at again, so the graph shrinks fast. Rounds take the order of the nodes and an order by chance
    in turn: the one ends a star in two rounds, the other shortens a chain to about a third, however its nodes are numbered. At the end
    the mappings are chained, the last first. Every round is stored in the shared folder, which keeps plans short and lets Spark
    split joins on nodes with very many links. No links give no rows.
    """
    store = TableStore(links.sparkSession)
    mappings = []
    links = store.write(links.filter("a <> b").distinct(), "component_links")
    while not links.isEmpty():
        order = F.xxhash64 if len(mappings) % 2 else lambda node, _: F.col(node)
        chance = F.lit(len(mappings))
        both = links.union(links.select("b", "a"))
        down = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", order("b", chance)).alias("b"))
        first = F.when(order("node", chance) < order("b", chance), F.col("node")).otherwise(F.col("b"))
        down = store.write(down.select("node", first.alias("to")), "component_steps")
        mappings.append(down)
        ends = links.join(down.toDF("a", "x"), "a").join(down.toDF("b", "y"), "b")
        links = store.write(ends.filter("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "component_links")
    if not mappings:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    by_order = len(mappings) == 1
    labels = mappings.pop()
    while mappings:
        later = labels.toDF("to", "last")
        joined = mappings.pop().join(later, "to", "left")
        labels = store.write(joined.select("node", F.coalesce("last", "to").alias("to")), "component_steps")
    if by_order:
        return labels.toDF("node", "component")
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(smallest, "to").select("node", "component")


def join_trees(parent, a, b) -> None:
    """Connect positions ``a`` and ``b`` in the forest ``parent``, an array whose trees are kept flat, with the smallest position on top."""
    import numpy as np

    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            np.copyto(parent, parent[parent])
