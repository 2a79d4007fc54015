"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsledger.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node in ``links`` (a, b).

    Rounds of two steps bring all nodes of a component next to its smallest one: first every
    node's larger neighbours are linked to its smallest neighbour, then its smaller ones are.
    Both aggregate by node without gathering neighbours, and the number of rounds grows with
    the logarithm of a component's size. They end as soon as every component is a star around
    its smallest node. Each round is written to ``scratch`` and replaces the one before.
    """
    def linked_to_least(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        return edges.join(least, "a")

    links = scratch.write(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct())
    while True:
        # In a star, each node but the smallest has one link, and that leads to a smaller node.
        ends = links.selectExpr("inline(array(struct(a AS node, 1 AS down), struct(b AS node, 0 AS down)))")
        if not ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("n")) \
                .agg(F.count_if(F.expr("down > 0 AND n > 1"))).first()[0]:
            return links.selectExpr("inline(array(struct(a AS node, b AS root), struct(b AS node, b AS root)))").distinct()
        # One pass over the links gives both directions; a union would plan, and run, all steps before it twice.
        both = links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        large = linked_to_least(both).filter("b > a").selectExpr("b AS a", "least AS b")
        small = linked_to_least(large)
        last, links = links, scratch.write(small.selectExpr("inline(array(struct(b AS a, least AS b), struct(a, least AS b)))")
                                           .filter("a <> b").distinct())
        scratch.delete(last)
