"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge: `node`, `component`.

    `edges` has two columns of type long. Alternates two steps until nothing changes: link a
    node's larger neighbours to its smallest one, then its smaller neighbours. Paths shrink to
    stars in a number of rounds that grows with the logarithm of the graph. Each round goes to
    the session's checkpoint folder, so that a lost executor costs no earlier round. Loops,
    repeated edges and edges with a null end add nothing."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges, before = edges.distinct().checkpoint(), None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(least).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
