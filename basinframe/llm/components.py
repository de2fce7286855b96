"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node it can see."""
    both = edges.select("hi", "lo").union(edges.select(F.col("lo"), F.col("hi"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("hi"), F.least("node", "least").alias("lo"))
            .where("hi <> lo").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (edges.join(least, "hi").where("lo <> least")
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.union(least.select("hi", F.col("least").alias("lo"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Give ``(node, root)`` for every node that has an edge; the root is the component's smallest node.

    ``a`` and ``b`` name two columns of one orderable integer type.  Self-loops, repeated
    and reversed edges are harmless.  Each round is a stored table, so a lost
    executor costs no earlier round; the number of rounds grows with the
    logarithm of the longest path.
    """
    current = stored(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                     .where("hi <> lo").distinct(), "edges")
    before = _fingerprint(current)
    while before[0]:
        current = stored(_small_star(_large_star(current)), "edges")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return (current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            .union(current.select("lo", "lo").distinct()))
