"""Patch graphs from stored patch tables, kept in an archive that later runs complete.

Patches are numbered and placed without a task that sees a whole state: counts
per chunk give the offsets of node ids, and distinct rows and columns per area
give the ranks that close gaps in the grid.  Neighbours meet by cell.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinframe.operators.patches import AREA, NEIGHBOUR_OFFSETS
from basinframe.operators.sizing import attach
from basinframe.sources.folders import read_parts, write_parts

CHUNK = [*AREA, "chunk_id"]
FEATURES = ["vv_pre_mean", "vh_pre_mean", "vv_change_mean", "vh_change_mean", "vh_change_std", "ndwi_event_mean",
            "elevation_mean", "elevation_std"]


def finite(column: str) -> Column:
    """The value as a double; 0 for null, NaN and infinite ones."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def _rank(placed: DataFrame, column: str, name: str) -> DataFrame:
    """Position of each distinct row or column of an area among those that hold patches."""
    distinct = placed.where(F.col(column).isNotNull()).select(*AREA, column).distinct()
    return distinct.withColumn(name, F.row_number().over(Window.partitionBy(*AREA).orderBy(column)) - 1)


def patch_places(patches: DataFrame) -> DataFrame:
    """All patches with ``node_id``, ``grid_row`` and ``grid_col``.

    A chunk without any row or any column offsets takes its patches' positions as
    rows of one column.  A patch that still lacks either has no cell.  Node ids
    count from 0 per state by year, area, chunk and position.
    """
    chunks = patches.groupBy(*CHUNK).agg(F.count(F.lit(1)).alias("size"), ((F.count("row_px") == 0) | (F.count("col_px") == 0)).alias("listed"))
    before = Window.partitionBy("state").orderBy("year", "area", "chunk_id").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    placed = attach(patches, chunks, CHUNK)
    row = F.when(F.col("listed"), F.col("local_patch")).otherwise(F.col("row_px"))
    col = F.when(F.col("listed"), F.lit(0)).otherwise(F.col("col_px"))
    within = Window.partitionBy(*CHUNK).orderBy("local_patch", "patch_id")
    placed = (placed.withColumns({"at_row": F.when(row.isNotNull() & col.isNotNull(), row), "at_col": F.when(row.isNotNull() & col.isNotNull(), col)})
              .withColumn("node_id", (F.col("offset") + F.row_number().over(within) - 1).cast("long")).drop("offset", "listed"))
    for column, name in (("at_row", "grid_row"), ("at_col", "grid_col")):
        placed = attach(placed, _rank(placed, column, name), [*AREA, column], "left")
    return placed.drop("at_row", "at_col")


def around(cells: DataFrame) -> DataFrame:
    """Every cell's row once for each of the eight cells around it, under that cell's place."""
    offsets = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r, c in NEIGHBOUR_OFFSETS])
    moved = cells.withColumn("o", F.explode(offsets))
    return moved.withColumns({"grid_row": F.col("grid_row") + F.col("o.r"), "grid_col": F.col("grid_col") + F.col("o.c")}).drop("o")


def neighbour_sums(placed: DataFrame, columns: list[str]) -> DataFrame:
    """``placed`` with ``neighbours`` and, per column, ``around_<column>``: the mean over all neighbours, 0 without any.

    Patches are added up by cell first, so cells with many patches cost no pairs.
    """
    cell = [*AREA, "grid_row", "grid_col"]
    held = placed.where(F.col("grid_row").isNotNull()).groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in columns])
    sums = around(held).groupBy(*cell).agg(F.sum("n").alias("neighbours"), *[F.sum(c).alias(f"around_{c}") for c in columns])
    joined = placed.join(sums, cell, "left").withColumn("neighbours", F.coalesce("neighbours", F.lit(0).cast("long")))
    # Rounding hides in which order the sums were taken.
    return joined.withColumns({f"around_{c}": F.round(F.coalesce(F.try_divide(f"around_{c}", "neighbours"), F.lit(0.0)), 6) for c in columns})


def edges(placed: DataFrame) -> DataFrame:
    """Directed edges ``(state, src, dst)`` between patches of neighbouring cells of an area."""
    cell = [*AREA, "grid_row", "grid_col"]
    nodes = placed.where(F.col("grid_row").isNotNull())
    near = around(nodes.select(*cell, F.col("node_id").alias("src")))
    return near.join(nodes.select(*cell, F.col("node_id").alias("dst")), cell).select("state", "src", "dst")


def scaling(placed: DataFrame) -> DataFrame:
    """Mean and population standard deviation of every feature per state; 1 for features that do not vary."""
    figures = [F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")) for c in FEATURES]
    rows = placed.groupBy("state").agg(F.array(*figures).alias("f")).select("state", F.posexplode("f").alias("place", "f"))
    return rows.select("state", "place", "f.feature", "f.mean", F.when(F.col("f.std") > 0, F.col("f.std")).otherwise(1.0).alias("std"))


def _scaled(nodes: DataFrame, scales: DataFrame) -> DataFrame:
    """Nodes with all features of their state's scale in one array."""
    by_state = scales.groupBy("state").agg(F.array_sort(F.collect_list(F.struct("place", "mean", "std"))).alias("scale"))
    values = F.zip_with(F.array(*FEATURES), "scale", lambda x, s: (x - s["mean"]) / s["std"])
    return attach(nodes, by_state, ["state"]).withColumn("features", values)


class GraphArchive:
    """Patch graphs in a folder: ``nodes``, ``edges``, ``scaling`` and a ``manifest``, all by state."""

    NODES = "patch_id long, node_id long, grid_row int, grid_col int, neighbours long, features array<double>, state string"
    EDGES = "src long, dst long, state string"
    SCALING = "place int, feature string, mean double, std double, state string"
    MANIFEST = "nodes long, edges long, features int, state string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, fields: str) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/{name}", self.spark.createDataFrame([], fields).schema)

    def manifest(self) -> DataFrame:
        """Nodes, edges and number of features of every finished state."""
        return self._read("manifest", self.MANIFEST)

    def complete(self, patches: DataFrame, force: Iterable[str] = ()) -> None:
        """Write the graphs of all states that are not finished, and again those in ``force``.

        A state counts as finished once the manifest has it, which is written last.
        """
        done = {r.state for r in self.manifest().select("state").collect()} - set(force)
        patches = patches.where(~F.col("state").isin(*done)) if done else patches
        if patches.isEmpty():
            return
        placed = patch_places(patches.withColumns({c: finite(c) for c in FEATURES}))
        scales = scaling(placed)
        nodes = _scaled(neighbour_sums(placed, []), scales).select("patch_id", "node_id", "grid_row", "grid_col", "neighbours", "features", "state")
        write_parts(nodes, f"{self.root}/nodes", "state")
        write_parts(edges(placed), f"{self.root}/edges", "state")
        write_parts(scales, f"{self.root}/scaling", "state")
        written = self.nodes().join(F.broadcast(patches.select("state").distinct()), "state", "left_semi")
        sizes = written.groupBy("state").agg(F.count(F.lit(1)).alias("nodes"), F.sum("neighbours").alias("edges"), F.max(F.size("features")).alias("features"))
        write_parts(sizes.select("nodes", "edges", "features", "state"), f"{self.root}/manifest", "state")

    def nodes(self) -> DataFrame:
        return self._read("nodes", self.NODES)

    def edges(self) -> DataFrame:
        return self._read("edges", self.EDGES)

    def scaling(self) -> DataFrame:
        return self._read("scaling", self.SCALING)

    def checked_nodes(self) -> DataFrame:
        """All nodes, after a check that the archive is whole: every edge end is a node and all counts agree."""
        ids = self.nodes().select("state", "node_id")
        ends = self.edges().select("state", F.explode(F.array("src", "dst")).alias("node_id"))
        loose = ends.join(ids, ["state", "node_id"], "left_anti").count()
        if loose:
            raise ValueError(f"{loose} edge ends of {self.root} are no nodes")
        counted = ids.groupBy("state").agg(F.count(F.lit(1)).alias("n")).join(
            self.edges().groupBy("state").agg(F.count(F.lit(1)).alias("e")), "state", "left")
        wrong = [r.state for r in self.manifest().join(counted, "state", "left").where(
            ~F.col("n").eqNullSafe(F.col("nodes")) | (F.coalesce("e", F.lit(0)) != F.col("edges"))).select("state").collect()]
        if wrong:
            raise ValueError(f"{self.root} lacks rows of {', '.join(sorted(wrong))}")
        return self.nodes()
