"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlkeeper.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Labels the ends of edges (columns ``a`` and ``b``): ``node``, ``label``, equal where connected.

    Each round, every node joins its neighbour that comes first in an order by
    hash, new in each round, and edges move up to the joined nodes.  The expected
    number of edges left falls by a constant share a round.  Each round's tables
    are written, so a lost executor costs one round at most.
    """
    edges = materialize(edges.filter("a <> b").select("a", "b"), "edges")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    seed = 0
    while not edges.isEmpty():
        seed += 1
        place = lambda c: F.struct(F.xxhash64(F.lit(seed), F.col(c)), F.col(c).alias("node"))
        ends = edges.union(edges.select("b", "a"))
        joined = materialize(ends.groupBy("a").agg(F.min(place("b")).alias("first")).select(
            F.col("a").alias("node"), F.least(place("a"), "first")["node"].alias("label")), "labels")
        if seed == 1:
            labels = joined
        else:
            up = joined.select(F.col("node").alias("label"), F.col("label").alias("up"))
            labels = labels.join(up, "label", "left").select(
                "node", F.coalesce("up", "label").alias("label"))
        of = lambda c, to: joined.select(F.col("node").alias(c), F.col("label").alias(to))
        edges = materialize(edges.join(of("a", "x"), "a").join(of("b", "y"), "b").filter("x <> y")
                            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                            .distinct(), "edges")
    return labels
