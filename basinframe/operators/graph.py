"""Patch-graph tables: node features, scaling, propagation, summaries and checks.

A graph is two tables: nodes ``(node_id, state, year, area, ...)`` and
weighted edges ``(src, dst, weight)``.  Propagation is a sparse product
``A . X``: edges join the source node's features and an aggregate keyed by
the destination sums ``weight * x``, so the work is proportional to the edge
count and no dense matrix or neighbour list is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.operators.patches import AREA
from basinframe.operators.sizing import attach


def sequence_index(sequences: DataFrame) -> DataFrame:
    """``(state, year, sequence_index)``: each year's 0-based position among its state's sequence years."""
    years = sequences.select("state", "year").distinct()
    pos = F.dense_rank().over(Window.partitionBy("state").orderBy("year")) - 1
    return years.withColumn("sequence_index", pos.cast("int"))


def node_features(nodes: DataFrame, stats: DataFrame, sequences: DataFrame) -> DataFrame:
    """Nodes with their patch statistics and the index of their year's sequence (-1 when none).

    Statistics of the flood mask are left out: they hold the flood fraction, the target.
    """
    keyed = nodes.join(stats.drop(*[c for c in stats.columns if c.startswith("mask_")]), AREA + ["row", "col"], "left")
    linked = attach(keyed, sequence_index(sequences), ["state", "year"], "left")
    return linked.fillna(-1, subset=["sequence_index"])


def feature_columns(df: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    """Numeric columns of ``df`` other than ``exclude``, in table order."""
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    return [c for c, t in df.dtypes if t in numeric and c not in exclude]


def standardize(df: DataFrame, cols: list[str], fit: DataFrame | None = None) -> DataFrame:
    """``(x - mean) / population std`` per column, fitted on ``fit`` (default ``df``); std 0 scales by 1.

    The fit is one aggregate row of two numbers per column, read on the
    driver and applied as literals, so scaling is a plain projection.
    """
    src = df if fit is None else fit
    row = src.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        mean = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
        std = row[f"s{i}"] if row[f"s{i}"] else 1.0
        out.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    rest = [c for c in df.columns if c not in cols]
    return df.select(*rest, *out)


def propagate(weights: DataFrame, features: DataFrame, cols: list[str], hops: int = 1) -> DataFrame:
    """``A^hops . X`` for the weighted edges ``(src, dst, weight)`` and node features ``X``.

    Each hop is one join of edges to source features and one aggregate per
    destination.  Nodes no edge reaches get 0.
    """
    x = features.select("node_id", *cols)
    w = weights.select("src", "dst", "weight")
    for _ in range(hops):
        sums = (w.join(x.withColumnRenamed("node_id", "src"), "src")
                .groupBy(F.col("dst").alias("node_id"))
                .agg(*[F.sum(F.col("weight") * F.col(c)).alias(c) for c in cols]))
        x = features.select("node_id").join(sums, "node_id", "left").fillna(0.0, subset=cols)
    return x


def graph_summary(nodes: DataFrame, weights: DataFrame, feature_width: int) -> DataFrame:
    """Per state: nodes, edges (self-loops excluded), areas, years, node id range and feature width."""
    node_state = nodes.select("node_id", "state")
    per_state = nodes.groupBy("state").agg(
        F.count(F.lit(1)).alias("nodes"), F.countDistinct("year", "area").alias("areas"),
        F.countDistinct("year").alias("years"), F.min("node_id").alias("min_node_id"),
        F.max("node_id").alias("max_node_id"))
    edges = (weights.filter(F.col("src") != F.col("dst"))
             .join(node_state.withColumnRenamed("node_id", "src"), "src")
             .groupBy("state").agg(F.count(F.lit(1)).alias("edges")))
    return (per_state.join(edges, "state", "left").fillna(0, subset=["edges"])
            .withColumn("feature_width", F.lit(feature_width)))


def graph_check(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Counts of integrity violations per check; a sound graph has every count 0.

    ``dangling_src`` / ``dangling_dst``: edge ends naming no node;
    ``duplicate_node_id``: ids used more than once; ``states_without_edges``:
    states whose nodes have no edge besides self-loops; ``nodes_without_self_loop``.
    """
    ids = nodes.select("node_id")
    loops = weights.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node_id"))
    linked = (weights.filter(F.col("src") != F.col("dst"))
              .join(nodes.select(F.col("node_id").alias("src"), "state"), "src").select("state").distinct())
    found = {
        "dangling_src": weights.join(ids.withColumnRenamed("node_id", "src"), "src", "left_anti"),
        "dangling_dst": weights.join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_anti"),
        "duplicate_node_id": ids.groupBy("node_id").count().filter(F.col("count") > 1),
        "states_without_edges": nodes.select("state").distinct().join(linked, "state", "left_anti"),
        "nodes_without_self_loop": ids.join(loops, "node_id", "left_anti"),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
             for name, df in found.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
