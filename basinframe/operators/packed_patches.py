"""Packed patches: the layers of 128-pixel tiles as arrays, in a store that later runs complete.

Source pixels go once to every tile that they touch, where numpy places or
resamples them, so a group never holds more than one tile's pixels.  Tiles are
chosen by their water mask before optical and elevation pixels are packed.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.functions import raster as rx
from basinframe.functions.scene_names import water_stage, window_dates
from basinframe.operators.panel import event_calendar
from basinframe.operators.patches import AREA, PATCH_SIZE, select_patches, turned_to_water
from basinframe.operators.raster import MAX_OPTICAL, SceneChecks, reference_grids, target_interval, valid_coverage
from basinframe.operators.sizing import attach, materialize, restrict_to
from basinframe.sources.folders import read_parts, scratch_folder, skipped_damage, stored, write_parts

CELLS = PATCH_SIZE * PATCH_SIZE
TILE = [*AREA, "row_px", "col_px"]
RADAR = ("s1_pre", "s1_event", "s1_post")
OPTICAL = ("s2_pre", "s2_event", "s2_post")
# Channels of every layer; each takes ``CELLS`` places of the layer's array.
CHANNELS = {**dict.fromkeys(RADAR, 4), **dict.fromkeys(OPTICAL, MAX_OPTICAL + len(rx.SPECTRAL_INDICES)), "dem": 1}
NEEDED = ("s1_pre", "s1_event", "dem")
GRID = ("height", "width", "x0", "y0", "dx", "dy")
PATCH_FIELDS = ", ".join(["row_px int, col_px int, label_fraction double", *[f"{layer} array<float>" for layer in CHANNELS],
                          "mask array<tinyint>, state string, year int, area string"])
PATCHES_PER_FILE = 256


def layer_scenes(checks: SceneChecks, events: DataFrame) -> DataFrame:
    """The scene behind every layer of an area, with its grid (``s_*``) and the area's radar grid (``t_*``).

    The scene with most valid pixels counts, then the lowest path.  Radar
    scenes off the area's grid and others in another reference system are left out.
    """
    last = F.max_by(F.struct("start_date", "end_date"), "event_no").alias("e")
    calendar = event_calendar(events).groupBy("state", "year").agg(last).select("state", "year", "e.*")
    start, end = window_dates(F.col("path"), F.col("year"))
    known = (checks.ok().join(reference_grids(checks), AREA).join(valid_coverage(checks), "scene_id").join(calendar, ["state", "year"], "left")
             .withColumns({"first": start, "last": end}))
    same = F.col("crs") == F.col("t_crs")
    for column in GRID:
        same = same & ((F.col("sensor") != "S1") | F.col(column).eqNullSafe(F.col(f"t_{column}")))
    stage = water_stage(F.col("path"), F.col("first"), F.col("last"), F.col("start_date"), F.col("end_date"))
    layer = F.when(F.col("sensor") == "DEM", "dem").otherwise(F.concat(F.lower("sensor"), F.lit("_"), stage))
    grids = [F.col(c).alias(f"s_{c}") for c in GRID] + [F.col(f"t_{c}") for c in GRID]
    best = F.min_by(F.struct("scene_id", *grids), F.struct(-F.coalesce("coverage", F.lit(0.0)), "path")).alias("s")
    named = known.where(same).withColumn("layer", layer).where(F.col("layer").isin(*CHANNELS))
    return materialize(named.groupBy(*AREA, "layer").agg(best).select(*AREA, "layer", "s.*"))


def lacking_layers(scenes: DataFrame, layers: DataFrame) -> DataFrame:
    """Every area of ``scenes`` with the layers that it lacks for packing."""
    held = layers.groupBy(*AREA).agg(F.collect_set("layer").alias("held"))
    lacking = F.array_except(F.array(*map(F.lit, NEEDED)), F.coalesce("held", F.array().cast("array<string>")))
    return scenes.select(*AREA).distinct().join(held, AREA, "left").select(*AREA, lacking.alias("lacking"))


def _radar_tile(rows: pd.DataFrame) -> pd.DataFrame:
    """Radar layers and water mask of one tile; cells without a pixel stay 0."""
    tile = rows[TILE].iloc[:1].reset_index(drop=True)
    cell = ((rows.y - rows.row_px) * PATCH_SIZE + rows.x - rows.col_px).to_numpy()
    planes = {layer: np.zeros((2, CELLS)) for layer in RADAR}
    seen = {layer: np.zeros(CELLS, bool) for layer in RADAR}
    for layer in RADAR:
        here = (rows.layer == layer).to_numpy()
        planes[layer][:, cell[here]] = rows.loc[here, ["vv", "vh"]].to_numpy().T
        seen[layer][cell[here]] = True
    mask = turned_to_water(*planes["s1_pre"], *planes["s1_event"]) & seen["s1_pre"] & seen["s1_event"]
    tile["label_fraction"] = mask.mean()
    for layer, (vv, vh) in planes.items():
        tile[layer] = [np.concatenate([vv, vh, vv - vh, vv + vh]).astype(np.float32)]
    tile["mask"] = [mask.astype(np.int8)]
    return tile


def radar_tiles(pixels: DataFrame, layers: DataFrame) -> DataFrame:
    """All full tiles with radar layers, water mask and its mean, ``label_fraction``."""
    vv, vh = rx.sar_scaled(rx.band(0), rx.band(1))
    grid = layers.where(F.col("layer").isin(*RADAR)).select(*AREA, "layer", "scene_id", "t_height", "t_width")
    placed = (attach(pixels, grid, ["scene_id"], already_materialized=True)
              .withColumns({"row_px": F.col("y") - F.col("y") % PATCH_SIZE, "col_px": F.col("x") - F.col("x") % PATCH_SIZE})
              .where((F.col("row_px") + PATCH_SIZE <= F.col("t_height")) & (F.col("col_px") + PATCH_SIZE <= F.col("t_width"))))
    fields = ", ".join(["state string, year int, area string, row_px int, col_px int, label_fraction double",
                        *[f"{layer} array<float>" for layer in RADAR], "mask array<tinyint>"])
    return placed.select(*TILE, "layer", "y", "x", vv.alias("vv"), vh.alias("vh")).groupBy(*TILE).applyInPandas(_radar_tile, fields)


def _stencil(first: int, count: int, t0: float, td: float, s0: float, sd: float) -> tuple[np.ndarray, np.ndarray]:
    """Lower source index and weight of the upper one for ``count`` target cells along an axis."""
    position = (t0 + (np.arange(first, first + count) + 0.5) * td - s0) / sd - 0.5
    lower = np.floor(position)
    return lower.astype(np.int64), position - lower


def _resampled_tile(rows: pd.DataFrame) -> pd.DataFrame:
    """Bilinear means of one layer's pixels on one tile, over neighbours that hold data; 0 without any."""
    one = rows.iloc[0]
    height, width = (int(min(PATCH_SIZE, one[size] - one[start])) for size, start in (("t_height", "row_px"), ("t_width", "col_px")))
    top, down = _stencil(int(one.row_px), height, one.t_y0, one.t_dy, one.s_y0, one.s_dy)
    left, right = _stencil(int(one.col_px), width, one.t_x0, one.t_dx, one.s_x0, one.s_dx)
    ys, xs = np.union1d(top, top + 1), np.union1d(left, left + 1)
    used = rows[rows.y.isin(ys) & rows.x.isin(xs)]
    bands = [f"b{i}" for i in range(MAX_OPTICAL)]
    source = np.full((len(bands), len(ys), len(xs)), np.nan)
    source[:, np.searchsorted(ys, used.y), np.searchsorted(xs, used.x)] = used[bands].to_numpy(dtype=float).T
    total, weight = np.zeros((2, len(bands), height, width))
    for row, by_row in ((top, 1 - down), (top + 1, down)):
        for col, by_col in ((left, 1 - right), (left + 1, right)):
            value = source[:, np.searchsorted(ys, row)[:, None], np.searchsorted(xs, col)]
            share = np.where(np.isnan(value), 0.0, by_row[:, None] * by_col)
            total += np.where(share > 0, value, 0.0) * share
            weight += share
    mean = np.divide(total, weight, out=np.zeros_like(total), where=weight > 0)
    tile = rows[[*TILE, "layer"]].iloc[:1].reset_index(drop=True)
    filled = np.nan_to_num(mean, nan=0.0, posinf=1.0, neginf=0.0)
    tile["most"] = [filled.max(axis=(1, 2))]
    tile["bands"] = [list(mean.reshape(len(bands), -1)) if one.chosen else None]
    return tile


def resampled_tiles(pixels: DataFrame, layers: DataFrame, chosen: DataFrame) -> DataFrame:
    """Optical and elevation layers on the radar grid, by tile.

    Every tile has ``most``, the maximum of each band; ``bands`` is null but for ``chosen`` tiles.
    """
    px = attach(pixels, layers.where(~F.col("layer").isin(*RADAR)), ["scene_id"], already_materialized=True)
    for axis, tile, size in (("y", "row_px", "height"), ("x", "col_px", "width")):
        lo, hi = target_interval(axis, f"t_{axis}0", f"t_d{axis}", f"s_{axis}0", f"s_d{axis}", f"t_{size}")
        starts = F.sequence(F.floor(lo / PATCH_SIZE).cast("int"), F.floor(hi / PATCH_SIZE).cast("int"))
        px = px.where(lo <= hi).withColumn(tile, F.explode(F.transform(starts, lambda i: i * PATCH_SIZE)))
    px = attach(px, chosen.select(*TILE, F.lit(True).alias("chosen")), TILE, "left", already_materialized=True)
    px = px.withColumn("chosen", F.coalesce("chosen", F.lit(False)))
    grids = [f"{side}_{c}" for side in "st" for c in GRID if side == "t" or c not in ("height", "width")]
    bands = [rx.band(i).alias(f"b{i}") for i in range(MAX_OPTICAL)]
    return px.select(*TILE, "layer", "chosen", "y", "x", *grids, *bands).groupBy(*TILE, "layer").applyInPandas(
        _resampled_tile, "state string, year int, area string, row_px int, col_px int, layer string, most array<double>, bands array<array<double>>")


def _optical_channels(bands: Column, most: Column) -> Column:
    """Reflectance of every band and the spectral indices, one after another."""
    place = {name: i for i, name in enumerate(rx.OPTICAL_BANDS)}
    scaled = F.transform(bands, lambda band, i: F.transform(band, lambda v: rx.reflectance(v, F.get(most, i) > rx.REFLECTANCE_COUNT_LIMIT)))
    indices = [(place[a], place[b]) for a, b in rx.SPECTRAL_INDICES.values()]
    # The scaled bands are bound to a name, so they are computed once for all indices.
    return F.flatten(F.transform(F.array(scaled), lambda s: F.flatten(F.concat(
        s, F.array(*[F.zip_with(F.get(s, a), F.get(s, b), rx.normalized_difference) for a, b in indices])))))


def pack_patches(checks: SceneChecks, layers: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """Places of the chosen tiles of all areas in ``layers``, and the tiles with every layer as one array.

    Tiles with at least 1% of water are taken, and every fifth without any.
    Layers without a scene are 0.  The tiles are read from tables in ``scratch``.
    """
    radar = stored(radar_tiles(checks.pixels, layers), f"{scratch}/radar", wide=True)
    tiles = radar.select(*AREA, F.col("row_px").alias("row"), F.col("col_px").alias("col"), F.col("label_fraction").alias("flood_fraction"))
    chosen = materialize(select_patches(tiles).select(*AREA, F.col("row").alias("row_px"), F.col("col").alias("col_px")))
    others = stored(resampled_tiles(checks.pixels, layers, chosen), f"{scratch}/others", wide=True)
    most = others.groupBy(*AREA, "layer").agg(F.array(*[F.max(F.get("most", i)) for i in range(MAX_OPTICAL)]).alias("most"))
    wanted = attach(others.where("bands is not null").drop("most"), most, [*AREA, "layer"])
    height = F.transform(F.get("bands", 0), lambda v: F.least(F.greatest(v, F.lit(0.0)), F.lit(rx.DEM_MAX_M)) / rx.DEM_MAX_M)
    values = F.when(F.col("layer") == "dem", height).otherwise(_optical_channels(F.col("bands"), F.col("most"))).cast("array<float>")
    by_tile = wanted.select(*TILE, "layer", values.alias("v")).groupBy(*TILE).agg(
        *[F.first(F.when(F.col("layer") == layer, F.col("v")), ignorenulls=True).alias(layer) for layer in (*OPTICAL, "dem")])
    packed = attach(radar, chosen, TILE, already_materialized=True).join(by_tile, TILE, "left")
    return chosen, packed.select("row_px", "col_px", "label_fraction", *[
        F.coalesce(layer, F.array_repeat(F.lit(0.0).cast("float"), count * CELLS)).alias(layer) for layer, count in CHANNELS.items()], "mask", *AREA)


class PatchArchive:
    """Packed patches by state, year and area in a folder, and a ``manifest`` of all areas looked at."""

    MANIFEST = "patches long, lacking array<string>, state string, year int, area string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, fields: str) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/{name}", self.spark.createDataFrame([], fields).schema)

    def manifest(self) -> DataFrame:
        """Patches of every area and the layers it lacks; an area's row is written after its patches."""
        return self._read("manifest", self.MANIFEST)

    def left_out(self) -> DataFrame:
        """Areas without patches for want of layers."""
        return self.manifest().where(F.size("lacking") > 0).drop("patches")

    def patches(self) -> DataFrame:
        return self._read("patches", PATCH_FIELDS).join(self.manifest().where("patches > 0"), AREA, "left_semi")

    def whole_areas(self) -> DataFrame:
        """Packed areas whose patches can all be read, every layer at full length."""
        full = F.size("mask") == CELLS
        for layer, count in CHANNELS.items():
            full = full & (F.size(layer) == count * CELLS)
        counted = self.patches().groupBy(*AREA).agg(F.count_if(full).alias("full"), F.count(F.lit(1)).alias("rows"))
        areas = self.manifest().where(F.size("lacking") == 0).join(counted, AREA, "left").fillna(0, ["full", "rows"])
        return areas.where("full = patches and rows = patches").select(*AREA)

    def complete(self, scenes: DataFrame, pixels: DataFrame, events: DataFrame, force: Iterable[tuple[str, int, str]] = ()) -> None:
        """Pack all areas that are missing, damaged or in ``force``, given as state, year and area."""
        with skipped_damage(self.spark):
            done = materialize(self.whole_areas())
        for state, year, area in force:
            done = done.where(~((F.col("state") == state) & (F.col("year") == year) & (F.col("area") == area)))
        pending = materialize(scenes.join(done, AREA, "left_anti"))
        if pending.isEmpty():
            return
        checks = SceneChecks(pending, restrict_to(pixels, pending, ["scene_id"]))
        layers = layer_scenes(checks, events)
        lacking = materialize(lacking_layers(pending, layers))
        layers = layers.join(lacking.where(F.size("lacking") == 0), AREA, "left_semi")
        with scratch_folder(self.spark, "patch-layers") as scratch:
            chosen, packed = pack_patches(checks, layers, scratch)
            sizes = materialize(chosen.groupBy(*AREA).agg(F.count(F.lit(1)).alias("patches")))
            file = F.pmod(F.xxhash64("row_px", "col_px"), F.ceil(F.col("patches") / PATCHES_PER_FILE))
            spread = attach(packed, sizes, AREA, already_materialized=True).repartition(*AREA, file).drop("patches")
            write_parts(spread, f"{self.root}/patches", *AREA, rows_per_file=PATCHES_PER_FILE, wide=True)
        seen = lacking.join(sizes, AREA, "left").fillna(0, ["patches"])
        write_parts(seen.select("patches", "lacking", *AREA), f"{self.root}/manifest", *AREA)
