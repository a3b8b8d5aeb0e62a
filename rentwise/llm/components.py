"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked item.

    ``links`` has the columns ``a`` and ``b``, whose values should be in no
    particular order, such as hashes. Every item moves to its smallest
    neighbour and the links move with it; what then joins an item to itself
    goes. Each round removes a share of the items, so the number of rounds
    grows with the logarithm of the largest component. Returns ``item`` and
    ``component``, one of the component's items.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = both.groupBy(F.col("a").alias("item")).agg(F.min("b").alias("to"))
        moves = materialize(moves.select("item", F.least("item", "to").alias("to")), "moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "component")
        else:
            moved = moves.select(F.col("item").alias("component"), "to")
            labels = labels.join(moved, "component", "left")
            labels = labels.select("item", F.coalesce("to", "component").alias("component"))
            labels = materialize(labels, "components")
        moved_a = moves.select(F.col("item").alias("a"), F.col("to").alias("to_a"))
        moved_b = moves.select(F.col("item").alias("b"), F.col("to").alias("to_b"))
        links = links.join(moved_a, "a").join(moved_b, "b").where("to_a <> to_b")
        links = links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        links = materialize(links, "links")
    return labels if labels is not None else links.select(F.col("a").alias("item"), F.col("b").alias("component"))


def join_components(links: DataFrame, labels: DataFrame, between: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """Components of ``links`` and of all links that ``between`` finds from one component to another.

    ``between(labels, best_only)`` returns the links between components, or only
    the most promising one of each. Those come first, for as long as they join
    any, since two large components may be linked by as many pairs as the product
    of their sizes. A last search then looks at all pairs that are still apart.
    """
    best_only = True
    while True:
        more = materialize(between(labels, best_only), "links")
        found = not more.isEmpty()
        if found:
            links = links.union(more)
            labels = connected_components(links)
        if not best_only:
            return labels
        best_only = found
