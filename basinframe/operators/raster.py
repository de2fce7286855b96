"""Scene checks and pixel-table raster math.

Pixels are rows ``(scene_id, y, x, bands)``.  A single aggregate over the
pixel table (:func:`scene_summary`) yields every per-scene figure the jobs need
(pixel and band counts, nodata flags, valid-pixel counts, band maxima); it has
one row per scene, so it is materialised once and attached to pixel rows by a
size-checked broadcast join.  Aggregates are keyed by scene or by tile, and
their partial step runs before the shuffle, so a scene holding a large share
of all pixels never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.functions import raster as rx
from basinframe.operators.sizing import attach, materialize

MAX_OPTICAL = len(rx.OPTICAL_BANDS)
_KS = sorted(set(rx.SENSOR_BANDS.values()))


def _sensor_pick(prefix: str):
    """``when`` chain picking ``<prefix>_<k>`` by the scene's sensor."""
    expr = None
    for sensor, k in rx.SENSOR_BANDS.items():
        cond = F.col("sensor") == sensor
        expr = F.when(cond, F.col(f"{prefix}_{k}")) if expr is None else expr.when(cond, F.col(f"{prefix}_{k}"))
    return expr


def scene_summary(pixels: DataFrame) -> DataFrame:
    """One row per scene that has pixel rows.

    ``pixels``, ``band_count`` (longest band array), ``data_<k>`` (some of
    the first k bands is not nodata), ``valid_<k>`` (pixels with a finite
    value of magnitude above 1e-6 in the first k bands) and ``fill_max_<i>``
    (band maximum after NaN and -inf become 0 and +inf 1).
    """
    aggs = [F.count(F.lit(1)).alias("pixels"), F.max(F.size("bands")).alias("band_count")]
    for k in _KS:
        aggs.append(F.max(rx.any_band("bands", k, rx.has_data)).alias(f"data_{k}"))
        aggs.append(F.count_if(rx.any_band("bands", k, rx.is_valid_value)).alias(f"valid_{k}"))
    for i in range(MAX_OPTICAL):
        aggs.append(F.max(rx.reflectance_filled(rx.band(i))).alias(f"fill_max_{i}"))
    return pixels.groupBy("scene_id").agg(*aggs)


def scene_validation(scenes: DataFrame, summary: DataFrame) -> DataFrame:
    """Status of every catalogued scene; rejected scenes carry the reason.

    ``unreadable`` (no pixel rows), ``too_few_bands`` (under 2 for S1, 4 for
    S2, 1 for DEM), ``all_nodata`` (the first 2, 4 or 1 bands are all nodata),
    otherwise ``ok``.
    """
    s = scenes.select("scene_id", "sensor").join(summary, "scene_id", "left")
    need = F.coalesce(*[F.when(F.col("sensor") == sen, F.lit(k)) for sen, k in rx.SENSOR_BANDS.items()],
                      F.lit(1))
    band_count = F.coalesce(F.col("band_count"), F.lit(0))
    status = (F.when(F.col("pixels").isNull(), F.lit("unreadable"))
               .when(band_count < need, F.lit("too_few_bands"))
               .when(~F.coalesce(_sensor_pick("data"), F.col("data_1")), F.lit("all_nodata"))
               .otherwise(F.lit("ok")))
    return s.select("scene_id", "sensor", band_count.cast("int").alias("band_count"),
                    F.coalesce(F.col("pixels"), F.lit(0)).cast("bigint").alias("pixels"),
                    status.alias("status"))


class SceneChecks:
    """Scene catalogue joined with its pixel summary and validation status.

    The joined table has one row per scene; it is checkpointed once so that
    every job using it reads it back instead of rescanning the pixels.
    """

    def __init__(self, scenes: DataFrame, pixels: DataFrame):
        summary = scene_summary(pixels)
        status = scene_validation(scenes, summary).select("scene_id", "band_count", "pixels", "status")
        self.table = materialize(
            scenes.join(summary.drop("pixels", "band_count"), "scene_id", "left")
            .join(status, "scene_id", "inner"))
        self.pixels = pixels

    def validation(self) -> DataFrame:
        return self.table.select("scene_id", "sensor", "band_count", "pixels", "status")

    def ok(self, sensor: str | None = None) -> DataFrame:
        t = self.table.filter(F.col("status") == "ok")
        return t if sensor is None else t.filter(F.col("sensor") == sensor)


def band_profile(pixels: DataFrame) -> DataFrame:
    """Per scene and band position: count, min, max and mean of finite values."""
    exploded = pixels.select("scene_id", F.posexplode("bands").alias("band", "v"))
    v = F.col("v").cast("double")
    fin = F.when(rx.is_finite(v), v)
    return exploded.groupBy("scene_id", F.col("band").cast("int").alias("band")).agg(
        F.count(fin).alias("valid_count"),
        F.min(fin).alias("min_value"), F.max(fin).alias("max_value"), F.avg(fin).alias("mean_value"))


def valid_windows(pixels: DataFrame, size: int = 512) -> DataFrame:
    """Windows of ``size`` pixels (origins at multiples of ``size``) holding any finite value."""
    any_finite = rx.any_band("bands", None, rx.is_finite)
    row = (F.floor(F.col("y") / size) * size).cast("int")
    col = (F.floor(F.col("x") / size) * size).cast("int")
    return (pixels.filter(any_finite)
            .groupBy("scene_id", row.alias("row"), col.alias("col"))
            .agg(F.count(F.lit(1)).alias("valid_pixels")))


def valid_coverage(checks: SceneChecks) -> DataFrame:
    """Exact share of each ok scene's grid holding valid data in its sensor's bands."""
    return checks.ok().select(
        "scene_id",
        (_sensor_pick("valid") / (F.col("height") * F.col("width"))).alias("coverage"))


def valid_coverage_preview(checks: SceneChecks) -> DataFrame:
    """Coverage of each ok scene between 0 and 1, for a quick look.

    The scene checks have counted every valid pixel, so a reduced grid would
    only add an error and another scan.
    """
    share = F.least(F.lit(1.0), F.coalesce("coverage", F.lit(0.0)))
    return valid_coverage(checks).select("scene_id", share.alias("coverage_estimate"))


def sar_features(checks: SceneChecks) -> DataFrame:
    """Scaled VV and VH with their difference and sum for every pixel of ok radar scenes."""
    px = attach(checks.pixels, checks.ok("S1").select("scene_id"), ["scene_id"])
    vv, vh = rx.sar_scaled(rx.band(0), rx.band(1))
    return (px.select("scene_id", "y", "x", vv.alias("vv"), vh.alias("vh"))
            .withColumn("vv_minus_vh", F.col("vv") - F.col("vh"))
            .withColumn("vv_plus_vh", F.col("vv") + F.col("vh")))


def optical_reflectance(checks: SceneChecks) -> DataFrame:
    """Reflectance of the six optical bands and four spectral indices per pixel."""
    flags = checks.ok("S2").select(
        "scene_id", *[(F.col(f"fill_max_{i}") > rx.REFLECTANCE_COUNT_LIMIT).alias(f"counts_{i}")
                      for i in range(MAX_OPTICAL)])
    px = attach(checks.pixels, flags, ["scene_id"])
    cols = []
    for i, name in enumerate(rx.OPTICAL_BANDS):
        counts = F.coalesce(F.col(f"counts_{i}"), F.lit(False))
        cols.append(rx.reflectance(rx.band(i), counts).alias(name))
    out = px.select("scene_id", "y", "x", *cols)
    for name, (a, b) in rx.SPECTRAL_INDICES.items():
        out = out.withColumn(name, rx.normalized_difference(F.col(a), F.col(b)))
    return out


def listing_order(path: str = "path"):
    """Scene files list ``.tif`` first, then ``.tiff``, each in name order."""
    p = F.col(path)
    rank = F.when(p.endswith(".tif"), 0).when(p.endswith(".tiff"), 1).otherwise(2)
    return F.struct(rank.alias("ext_rank"), p.alias("path"))


def reference_grids(checks: SceneChecks) -> DataFrame:
    """Per (state, year, area) the grid of its first ok radar scene in listing order."""
    s1 = checks.ok("S1")
    grid = F.struct("scene_id", "height", "width", "x0", "y0", "dx", "dy", "crs")
    return (s1.groupBy("state", "year", "area")
            .agg(F.min_by(grid, listing_order()).alias("t"))
            .select("state", "year", "area",
                    *[F.col(f"t.{c}").alias(f"t_{c}") for c in
                      ("scene_id", "height", "width", "x0", "y0", "dx", "dy", "crs")]))


def _regrid_pairs(checks: SceneChecks, sensor: str) -> DataFrame:
    """Source scenes of ``sensor`` with the reference grid of their area (same crs)."""
    src = checks.ok(sensor).select(
        "scene_id", "state", "year", "area", "crs",
        F.col("height").alias("s_height"), F.col("width").alias("s_width"),
        F.col("x0").alias("s_x0"), F.col("y0").alias("s_y0"),
        F.col("dx").alias("s_dx"), F.col("dy").alias("s_dy"))
    pairs = src.join(reference_grids(checks), ["state", "year", "area"]) \
        .filter(F.col("crs") == F.col("t_crs"))
    return materialize(pairs.filter(
        F.col("t_height").isNotNull() & F.col("t_width").isNotNull()
        & F.col("s_height").isNotNull() & F.col("s_width").isNotNull()))


def _axis_position(t: str, t0: str, td: str, s0: str, sd: str):
    """Fractional source index of target index ``t`` along one axis."""
    return (F.col(t0) + (F.col(t) + F.lit(0.5)) * F.col(td) - F.col(s0)) / F.col(sd) - F.lit(0.5)


def target_interval(s: str, t0: str, td: str, s0: str, sd: str, tn: str):
    """First and last target index whose bilinear stencil may include source index ``s``; none if first > last.

    The stencil of target ``t`` holds ``floor(u(t))`` and ``floor(u(t)) + 1``,
    so ``t`` qualifies when ``u(t)`` lies in ``[s - 1, s + 1)``; ``u`` is
    linear in ``t``, so this is an index interval (widened by one and
    checked exactly afterwards).
    """
    a = F.col(td) / F.col(sd)
    b = (F.col(t0) + F.lit(0.5) * F.col(td) - F.col(s0)) / F.col(sd) - F.lit(0.5)
    e1 = (F.col(s) - F.lit(1) - b) / a
    e2 = (F.col(s) + F.lit(1) - b) / a
    return (F.greatest(F.lit(0), F.floor(F.least(e1, e2)) - 1),
            F.least(F.col(tn) - 1, F.ceil(F.greatest(e1, e2)) + 1))


def _candidate_targets(*axis: str):
    """The target indices of :func:`target_interval`."""
    lo, hi = target_interval(*axis)
    return F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int"))).otherwise(F.array())


def _axis_weight(s: str, u: str):
    """Bilinear weight of source index ``s`` for fractional position ``u``; null if unused."""
    f = F.floor(F.col(u))
    frac = F.col(u) - f
    return F.when(F.col(s) == f, F.lit(1.0) - frac).when(F.col(s) == f + 1, frac)


def regrid_bilinear(checks: SceneChecks, sensor: str, band_names: tuple[str, ...],
                    target_rows_per_task: int = 256) -> DataFrame:
    """Resample scenes of ``sensor`` onto their area's reference radar grid.

    Each source pixel is scattered to the target cells whose four-neighbour
    stencil contains it, weighted bilinearly; one aggregate per target cell
    then forms ``sum(w * v) / sum(w)`` over neighbours holding data (0 when
    none).  Cells no neighbour reaches are supplied by the target grid itself,
    generated row by row so no single task produces a whole grid.  Bands the
    source lacks are null.
    """
    pairs = _regrid_pairs(checks, sensor)
    px = attach(checks.pixels, pairs, ["scene_id"])
    scattered = (px
                 .withColumn("ty", F.explode(_candidate_targets("y", "t_y0", "t_dy", "s_y0", "s_dy", "t_height")))
                 .withColumn("v", _axis_position("ty", "t_y0", "t_dy", "s_y0", "s_dy"))
                 .withColumn("wy", _axis_weight("y", "v"))
                 .filter(F.col("wy").isNotNull())
                 .withColumn("tx", F.explode(_candidate_targets("x", "t_x0", "t_dx", "s_x0", "s_dx", "t_width")))
                 .withColumn("u", _axis_position("tx", "t_x0", "t_dx", "s_x0", "s_dx"))
                 .withColumn("wx", _axis_weight("x", "u"))
                 .filter(F.col("wx").isNotNull())
                 .withColumn("w", F.col("wx") * F.col("wy")))
    contrib = []
    for i, name in enumerate(band_names):
        v = rx.band(i)
        ok = F.when(rx.has_data(v), F.col("w"))
        contrib += [(ok * v).alias(f"wv_{name}"), ok.alias(f"w_{name}")]
    parts = scattered.select("scene_id", F.col("ty").alias("y"), F.col("tx").alias("x"), *contrib)

    rows = pairs.select("scene_id", F.explode(F.sequence(F.lit(0), F.col("t_height") - 1)).alias("y"),
                        "t_width")
    n_row_tasks = max(1, target_rows_per_task)
    grid = (rows.repartition(F.floor(F.col("y") / n_row_tasks), "scene_id")
            .select("scene_id", "y", F.explode(F.sequence(F.lit(0), F.col("t_width") - 1)).alias("x")))
    empty = [F.lit(None).cast("double").alias(f"{p}_{name}") for name in band_names for p in ("wv", "w")]
    grid_rows = grid.select("scene_id", "y", "x", *empty)

    sums = []
    for name in band_names:
        sums += [F.sum(f"wv_{name}").alias(f"wv_{name}"), F.sum(f"w_{name}").alias(f"w_{name}")]
    cell = parts.unionByName(grid_rows).groupBy("scene_id", "y", "x").agg(*sums)
    nb = checks.ok(sensor).select("scene_id", F.col("band_count").alias("nb"))
    out = attach(cell, nb, ["scene_id"])
    values = []
    for i, name in enumerate(band_names):
        w, wv = F.col(f"w_{name}"), F.col(f"wv_{name}")
        value = F.when(F.coalesce(w, F.lit(0.0)) > 0, wv / w).otherwise(F.lit(0.0))
        values.append(F.when(F.col("nb") > i, value).alias(name))
    return out.select("scene_id", "y", "x", *values)


def regrid_optical(checks: SceneChecks) -> DataFrame:
    """Optical scenes resampled onto their area's reference radar grid, raw values."""
    return regrid_bilinear(checks, "S2", rx.OPTICAL_BANDS)


def dem_normalize(checks: SceneChecks) -> DataFrame:
    """Elevation on the reference radar grid, clipped to 0-2700 m and scaled to [0, 1]."""
    dem = regrid_bilinear(checks, "DEM", ("elevation",))
    e = F.least(F.greatest(F.coalesce(F.col("elevation"), F.lit(0.0)), F.lit(0.0)), F.lit(rx.DEM_MAX_M))
    return dem.select("scene_id", "y", "x", (e / F.lit(rx.DEM_MAX_M)).alias("elevation"))
