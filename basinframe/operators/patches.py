"""Flood mask, tiles, kept patches, chunk ids, patch statistics and the patch graph.

Pre-event and flood radar pixels of an area meet in one aggregate keyed by
``(state, year, area, y, x)`` with conditional values per role, instead of a
self-join.  Tiles are aggregates keyed by tile; selection and chunk numbering
are windows per area over tiles, whose number grows with the area, not with
pixels.  Graph edges come from exploding each node's eight neighbour offsets
and one equi-join, so no pair of nodes is ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.functions import raster as rx
from basinframe.operators.raster import SceneChecks
from basinframe.operators.sizing import attach, checked_broadcast

# Change-detection rule on scaled radar values: a pixel is flooded when VH (or
# VV) dropped by more than 0.05 and the flood-time value is below 0.52 (0.55).
DELTA_LIMIT = -0.05
FLOOD_VH_LIMIT = 0.52
FLOOD_VV_LIMIT = 0.55

PATCH_SIZE = 128
MIN_FLOOD_FRACTION = 0.01
KEEP_EVERY_EMPTY = 5
CHUNK_SIZE = 1500
AREA = ["state", "year", "area"]
S1_CHANNELS = ("vv", "vh", "vv_minus_vh", "vv_plus_vh")


def flood_mask(checks: SceneChecks, chosen: DataFrame) -> DataFrame:
    """Per pixel of each area: scaled pre and flood radar values, their change and the mask.

    ``chosen`` names one S1 scene per area for stages ``pre`` and ``flood``
    (columns ``state, year, area, sensor, stage, scene_id``).  Areas lacking
    either scene, and pixels missing from either, get no mask.
    """
    roles = (chosen.filter((F.col("sensor") == "S1") & F.col("stage").isin("pre", "flood"))
             .select("scene_id", *AREA, F.col("stage").alias("role")))
    px = attach(checks.pixels, roles, ["scene_id"])
    vv, vh = rx.sar_scaled(rx.band(0), rx.band(1))
    px = px.select(*AREA, "y", "x", "role", vv.alias("vv"), vh.alias("vh"))
    aggs = []
    for role in ("pre", "flood"):
        for c in ("vv", "vh"):
            aggs.append(F.max(F.when(F.col("role") == role, F.col(c))).alias(f"{role}_{c}"))
    m = (px.groupBy(*AREA, "y", "x").agg(*aggs)
         .filter(F.col("pre_vv").isNotNull() & F.col("flood_vv").isNotNull()))
    d_vv = F.col("flood_vv") - F.col("pre_vv")
    d_vh = F.col("flood_vh") - F.col("pre_vh")
    flooded = turned_to_water(F.col("pre_vv"), F.col("pre_vh"), F.col("flood_vv"), F.col("flood_vh")).cast("int")
    return m.withColumns({"delta_vv": d_vv, "delta_vh": d_vh, "mask": flooded})


def turned_to_water(pre_vv, pre_vh, flood_vv, flood_vh):
    """Whether scaled VH (or VV) fell by more than 0.05 to below 0.52 (0.55); takes columns or numpy arrays."""
    vh = ((flood_vh - pre_vh) < DELTA_LIMIT) & (flood_vh < FLOOD_VH_LIMIT)
    vv = ((flood_vv - pre_vv) < DELTA_LIMIT) & (flood_vv < FLOOD_VV_LIMIT)
    return vh | vv


def mask_summary(mask: DataFrame, chosen: DataFrame) -> DataFrame:
    """Flooded share of each area's mask, with the scenes it came from."""
    src = (chosen.filter((F.col("sensor") == "S1") & F.col("stage").isin("pre", "flood"))
           .groupBy(*AREA).agg(F.max(F.when(F.col("stage") == "pre", F.col("scene_id"))).alias("pre_scene_id"),
                               F.max(F.when(F.col("stage") == "flood", F.col("scene_id"))).alias("flood_scene_id")))
    s = mask.groupBy(*AREA).agg(F.count(F.lit(1)).alias("pixels"), F.sum("mask").alias("flooded_pixels"),
                                F.avg("mask").alias("flood_fraction"))
    return s.join(src, AREA, "left")


def area_grids(checks: SceneChecks, chosen: DataFrame) -> DataFrame:
    """Grid size of each area's pre-event radar scene."""
    pre = chosen.filter((F.col("sensor") == "S1") & (F.col("stage") == "pre")).select("scene_id", *AREA)
    return pre.join(checks.table.select("scene_id", "height", "width"), "scene_id").drop("scene_id")


def tile_patches(mask: DataFrame, grids: DataFrame, size: int = PATCH_SIZE) -> DataFrame:
    """Full ``size`` x ``size`` tiles of each area's mask with their flood fraction."""
    t = mask.withColumns({"row": (F.floor(F.col("y") / size) * size).cast("int"),
                          "col": (F.floor(F.col("x") / size) * size).cast("int")})
    tiles = t.groupBy(*AREA, "row", "col").agg(
        F.count(F.lit(1)).alias("pixels"), F.avg("mask").alias("flood_fraction"))
    full = tiles.join(checked_broadcast(grids), AREA).filter(
        (F.col("row") + size <= F.col("height")) & (F.col("col") + size <= F.col("width")))
    return full.drop("height", "width")


def select_patches(tiles: DataFrame, min_fraction: float = MIN_FLOOD_FRACTION,
                   every: int = KEEP_EVERY_EMPTY) -> DataFrame:
    """Tiles with enough flood, plus every ``every``-th empty tile in row-major order.

    Tiles with a fraction strictly between 0 and ``min_fraction`` are dropped.
    Adds ``is_empty_kept``.
    """
    order = Window.partitionBy(*AREA).orderBy("row", "col").rowsBetween(Window.unboundedPreceding, 0)
    empty = F.col("flood_fraction") == 0
    t = tiles.withColumn("empties", F.sum(empty.cast("int")).over(order))
    empty_kept = empty & (F.col("empties") % every == 0)
    return (t.withColumn("is_empty_kept", empty_kept)
            .filter((F.col("flood_fraction") >= min_fraction) | empty_kept).drop("empties"))


def select_patches_legacy(tiles: DataFrame, min_fraction: float = MIN_FLOOD_FRACTION,
                          every: int = KEEP_EVERY_EMPTY) -> DataFrame:
    """Older rule: an empty tile is kept when the number kept so far is a multiple of ``every``.

    The rule depends on its own output, so each area's tile flags are folded
    in row-major order with ``aggregate`` over a sorted array of (row, col,
    flag) structs; the fold touches one small struct per tile of one area.
    """
    flags = tiles.groupBy(*AREA).agg(F.sort_array(F.collect_list(F.struct(
        "row", "col", (F.col("flood_fraction") >= min_fraction).alias("big"),
        (F.col("flood_fraction") == 0).alias("empty")))).alias("t"))
    init = F.struct(F.lit(0).alias("kept"), F.array().cast("array<struct<row:int,col:int,empty_kept:boolean>>").alias("out"))

    def step(acc, e):
        take_empty = e["empty"] & (acc["kept"] % every == 0)
        take = e["big"] | take_empty
        item = F.struct(e["row"].alias("row"), e["col"].alias("col"), take_empty.alias("empty_kept"))
        return F.struct(F.when(take, acc["kept"] + 1).otherwise(acc["kept"]).alias("kept"),
                        F.when(take, F.concat(acc["out"], F.array(item))).otherwise(acc["out"]).alias("out"))
    kept = flags.select(*AREA, F.inline(F.aggregate("t", init, step)["out"]))
    return tiles.join(kept, AREA + ["row", "col"]).withColumnRenamed("empty_kept", "is_empty_kept")


def assign_chunks(kept: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """``chunk_id`` and ``local_patch`` from each kept tile's row-major position in its area."""
    pos = F.row_number().over(Window.partitionBy(*AREA).orderBy("row", "col")) - 1
    return kept.withColumn("pos", pos).withColumns({
        "chunk_id": F.floor(F.col("pos") / chunk_size).cast("int"),
        "local_patch": (F.col("pos") % chunk_size).cast("int")}).drop("pos")


def patch_stats(mask: DataFrame, kept: DataFrame, size: int = PATCH_SIZE) -> DataFrame:
    """Mean, population std, min and max per channel of each kept patch.

    Layers: scaled radar before (``s1_pre``) and during (``s1_flood``) the
    event, their pixelwise change (``s1_change``), each with channels VV, VH,
    VV-VH and VV+VH, and the flood mask.  Columns ``<layer>_c<i>_<stat>``.
    """
    t = mask.withColumns({"row": (F.floor(F.col("y") / size) * size).cast("int"),
                          "col": (F.floor(F.col("x") / size) * size).cast("int")})
    t = t.join(checked_broadcast(kept.select(*AREA, "row", "col")), AREA + ["row", "col"], "left_semi")
    layers = {}
    for role in ("pre", "flood"):
        vv, vh = F.col(f"{role}_vv"), F.col(f"{role}_vh")
        layers[f"s1_{role}"] = [vv, vh, vv - vh, vv + vh]
    layers["s1_change"] = [f - p for f, p in zip(layers["s1_flood"], layers["s1_pre"])]
    layers["mask"] = [F.col("mask").cast("double")]
    # Channels are projected first so the aggregate refers to plain columns.
    named = {f"{layer}_c{i}": c for layer, chans in layers.items() for i, c in enumerate(chans)}
    t = t.select(*AREA, "row", "col", *[c.alias(n) for n, c in named.items()])
    aggs = []
    for n in named:
        aggs += [F.avg(n).alias(f"{n}_mean"), F.stddev_pop(n).alias(f"{n}_std"),
                 F.min(n).alias(f"{n}_min"), F.max(n).alias(f"{n}_max")]
    return t.groupBy(*AREA, "row", "col").agg(*aggs)


NEIGHBOUR_OFFSETS = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)]


def patch_nodes(kept: DataFrame, size: int = PATCH_SIZE) -> DataFrame:
    """Graph nodes: kept patches with grid indices and a dense id in (state, year, area, row, col) order."""
    nodes = kept.select(*AREA, "row", "col", "flood_fraction",
                        (F.col("row") / size).cast("int").alias("grid_row"),
                        (F.col("col") / size).cast("int").alias("grid_col"))
    local = F.row_number().over(Window.partitionBy(*AREA).orderBy("row", "col")) - 1
    nodes = nodes.withColumn("local_node_id", local)
    # Offsets come from the per-area node counts, a table with one row per area.
    counts = nodes.groupBy(*AREA).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(*AREA).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*AREA, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (nodes.join(checked_broadcast(offsets), AREA)
            .withColumn("node_id", (F.col("offset") + F.col("local_node_id")).cast("long"))
            .drop("offset"))


def grid_edges(nodes: DataFrame, radius: int = 1) -> DataFrame:
    """Directed edges between nodes within Chebyshev ``radius`` in the same area, no self-loops."""
    offsets = [(dr, dc) for dr in range(-radius, radius + 1) for dc in range(-radius, radius + 1)
               if (dr, dc) != (0, 0)]
    arr = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in offsets])
    src = nodes.select(*AREA, F.col("node_id").alias("src"), "grid_row", "grid_col", F.explode(arr).alias("o"))
    src = src.select(*AREA, "src", (F.col("grid_row") + F.col("o.dr")).alias("grid_row"),
                     (F.col("grid_col") + F.col("o.dc")).alias("grid_col"))
    dst = nodes.select(*AREA, "grid_row", "grid_col", F.col("node_id").alias("dst"))
    return src.join(dst, AREA + ["grid_row", "grid_col"]).select("src", "dst")


def normalized_adjacency(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges plus self-loops weighted ``1 / sqrt(deg(src) * deg(dst))``, degrees counting the loop."""
    loops = nodes.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"))
    full = edges.select("src", "dst").unionByName(loops)
    deg = full.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    j = (full.join(deg.withColumnRenamed("deg", "ds"), "src")
         .join(deg.withColumnRenamed("src", "dst").withColumnRenamed("deg", "dd"), "dst"))
    return j.select("src", "dst", (F.lit(1.0) / F.sqrt(F.col("ds") * F.col("dd"))).alias("weight"))


def neighbor_mean(edges: DataFrame, values: DataFrame, value_cols: list[str]) -> DataFrame:
    """Mean of in-neighbour values per node; isolated nodes get 0."""
    v = values.select(F.col("node_id").alias("src"), *value_cols)
    agg = edges.join(v, "src").groupBy("dst").agg(*[F.avg(c).alias(f"{c}_neighbor_mean") for c in value_cols])
    out = values.select("node_id").join(agg.withColumnRenamed("dst", "node_id"), "node_id", "left")
    return out.fillna(0.0)
