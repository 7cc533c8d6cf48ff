"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribo.session import written


def components(edges: DataFrame) -> DataFrame:
    """Component of every node of the edges (a, b): node, ``root``, the same node for all of a component.

    Each round every node points to one next to it, or to itself, and edges are
    redrawn between the nodes pointed to. A node and the one it points to stay
    connected by that, so components never split. The choice follows a hash that
    changes every round, which shrinks any graph, long chains too, by a constant
    factor a round on average. Repeated edges, loops and edges with a null end
    are dropped; no edges give no rows.
    """
    keep = lambda table: written(table, "components")
    tidy = lambda e: keep(e.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    edges, roots = tidy(edges), None
    for turn in count():
        if edges.isEmpty():
            break
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)), F.col(node).alias("node"))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy("a").agg(F.min(rank("b")).alias("other"))
        step = keep(lowest.select(F.col("a").alias("node"), F.least(rank("a"), "other")["node"].alias("next")))
        if roots is None:
            roots = step.withColumnRenamed("next", "root")
        else:
            moved = step.withColumnRenamed("node", "root")
            roots = keep(roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        a, b = (step.select(F.col("node").alias(end), F.col("next").alias(f"next_{end}")) for end in "ab")
        edges = tidy(edges.join(a, "a").join(b, "b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b")))
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
