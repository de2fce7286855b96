"""Stage composites: per-pixel means across all scenes of a stage.

A stage (pre-event, flood, post-event) of an area usually has several scene
windows.  Their pixels are averaged cell by cell in one aggregate keyed by
``(state, year, area, stage, y, x)``; map-side partial aggregation means only
per-cell partial sums cross the network, however many scenes a stage holds.

Radar composites average the scaled four-channel stack, a pixel counting when
any channel is valid; scenes whose grid differs from the stage's first listed
scene are left out.  Optical composites average each band separately after
regridding onto the area's radar grid and reflectance scaling, and the
spectral indices are computed from the averaged bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.functions import raster as rx
from basinframe.operators.raster import SceneChecks, regrid_optical
from basinframe.operators.scenes import STAGES
from basinframe.operators.sizing import attach, materialize

STAGE_KEYS = ["state", "year", "area", "stage"]
SAR_CHANNELS = ("vv", "vh", "vv_minus_vh", "vv_plus_vh")


def _valid(c):
    """A composited value counts when finite and not (near) zero."""
    return rx.is_finite(c) & (F.abs(c) > F.lit(rx.COVERAGE_EPSILON))


def stage_members(classified: DataFrame, sensor: str) -> DataFrame:
    """Scenes of ``sensor`` classified into a pre, flood or post stage."""
    return (classified.filter((F.col("sensor") == sensor) & F.col("stage").isin(*STAGES))
            .select("scene_id", *STAGE_KEYS, "listing"))


def sar_composite(checks: SceneChecks, classified: DataFrame) -> DataFrame:
    """Per stage and pixel, the mean scaled VV, VH, VV-VH and VV+VH over the stage's scenes.

    Only ok scenes shaped like the stage's first listed ok scene take part.
    A scene contributes to a pixel when any of its four channels is valid
    there; pixels without a contribution are 0.  ``scenes`` counts the
    contributing scenes per pixel.
    """
    members = stage_members(classified, "S1").join(
        checks.ok("S1").select("scene_id", "height", "width"), "scene_id")
    first = members.groupBy(*STAGE_KEYS).agg(
        F.min_by(F.struct("height", "width"), F.col("listing")).alias("f"))
    used = (members.join(first, STAGE_KEYS)
            .filter((F.col("height") == F.col("f.height")) & (F.col("width") == F.col("f.width")))
            .select("scene_id", *STAGE_KEYS))
    px = attach(checks.pixels, materialize(used), ["scene_id"])
    vv, vh = rx.sar_scaled(rx.band(0), rx.band(1))
    px = px.select(*STAGE_KEYS, "y", "x", vv.alias("vv"), vh.alias("vh"))
    px = px.withColumns({"vv_minus_vh": F.col("vv") - F.col("vh"), "vv_plus_vh": F.col("vv") + F.col("vh")})
    ok = F.lit(False)
    for c in SAR_CHANNELS:
        ok = ok | _valid(F.col(c))
    px = px.withColumn("ok", ok)
    aggs = [F.coalesce(F.avg(F.when(F.col("ok"), F.col(c))), F.lit(0.0)).alias(c) for c in SAR_CHANNELS]
    return px.groupBy(*STAGE_KEYS, "y", "x").agg(*aggs, F.count_if(F.col("ok")).alias("scenes"))


def scaled_regridded_optical(checks: SceneChecks, classified: DataFrame) -> DataFrame:
    """Staged optical scenes on their area's radar grid, scaled to reflectance.

    A band is divided by 10,000 when its maximum over the regridded scene
    exceeds 2 (the scene is in counts), then clipped to [0, 1].  Bands a
    scene lacks stay null.
    """
    staged = stage_members(classified, "S2").drop("listing")
    regridded = materialize(attach(regrid_optical(checks), staged, ["scene_id"]))
    band_max = regridded.groupBy("scene_id").agg(
        *[F.max(rx.reflectance_filled(F.col(b))).alias(f"max_{b}") for b in rx.OPTICAL_BANDS])
    r = attach(regridded, band_max, ["scene_id"])
    scaled = [F.when(F.col(b).isNotNull(),
                     rx.reflectance(F.col(b), F.col(f"max_{b}") > F.lit(rx.REFLECTANCE_COUNT_LIMIT))).alias(b)
              for b in rx.OPTICAL_BANDS]
    return r.select("scene_id", *STAGE_KEYS, "y", "x", *scaled)


def optical_composite(checks: SceneChecks, classified: DataFrame) -> DataFrame:
    """Per stage and radar-grid cell, the mean reflectance of each band and the spectral indices.

    Each band is averaged over the scenes where it is valid at that cell
    (0 when none); NDVI, NDWI, MNDWI and NDBI come from the averaged bands.
    """
    px = scaled_regridded_optical(checks, classified)
    aggs = [F.coalesce(F.avg(F.when(_valid(F.col(b)), F.col(b))), F.lit(0.0)).alias(b)
            for b in rx.OPTICAL_BANDS]
    out = px.groupBy(*STAGE_KEYS, "y", "x").agg(*aggs)
    return out.withColumns({name: rx.normalized_difference(F.col(a), F.col(b))
                            for name, (a, b) in rx.SPECTRAL_INDICES.items()})
