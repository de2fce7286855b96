"""Pixel-aligned layers of each area and what they say about each other.

Radar composites, optical indices, elevation and the flood mask arrive as
separate pixel tables keyed by ``(state, year, area, y, x)``.  They are
stacked with one union and folded into one row per pixel by a single
conditional aggregate, instead of a chain of joins.  An area is kept only
when it has pre-event and flood radar, a mask and elevation; other missing
layers read 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.operators.patches import AREA
from basinframe.operators.scenes import STAGES
from basinframe.operators.sizing import attach

KEY = AREA + ["y", "x"]
OPTICAL_LAYERS = ("ndvi", "ndwi", "mndwi")
REQUIRED = ("s1_pre_vv", "s1_flood_vv", "mask", "elevation")
WATER_INDEX_LIMIT = 0.0
OVERVIEW_STRIDE = 12


def align_layers(sar: DataFrame, optical: DataFrame, elevation: DataFrame, mask: DataFrame) -> DataFrame:
    """One row per area pixel with every layer side by side.

    ``sar`` and ``optical`` are stage composites (``stage`` column),
    ``elevation`` and ``mask`` are keyed by area pixel.
    """
    parts = [
        sar.select(*KEY, *[F.when(F.col("stage") == st, F.col(c)).alias(f"s1_{st}_{c}")
                           for st in STAGES for c in ("vv", "vh")]),
        optical.select(*KEY, *[F.when(F.col("stage") == st, F.col(c)).alias(f"s2_{st}_{c}")
                               for st in STAGES for c in OPTICAL_LAYERS]),
        elevation.select(*KEY, F.col("elevation").cast("double").alias("elevation")),
        mask.select(*KEY, F.col("mask").cast("double").alias("mask")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    layers = [c for c in stacked.columns if c not in KEY]
    pixels = stacked.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in layers])
    complete = (pixels.groupBy(*AREA).agg(*[F.count(c).alias(c) for c in REQUIRED])
                .filter(" AND ".join(f"{c} > 0" for c in REQUIRED)).select(*AREA))
    kept = attach(pixels, complete, AREA, "left_semi")
    return kept.fillna(0.0, subset=layers).select(*KEY, *layers)


def raster_overview(aligned: DataFrame, stride: int = OVERVIEW_STRIDE) -> DataFrame:
    """Every ``stride``-th row and column of pre and flood VH, their change, mask, flood NDWI and elevation."""
    on_grid = ((F.col("y") % stride) == 0) & ((F.col("x") % stride) == 0)
    return aligned.filter(on_grid).select(
        *KEY, F.col("s1_pre_vh").alias("pre_vh"), F.col("s1_flood_vh").alias("flood_vh"),
        (F.col("s1_flood_vh") - F.col("s1_pre_vh")).alias("delta_vh"), "mask",
        F.col("s2_flood_ndwi").alias("flood_ndwi"), "elevation")


def mask_agreement(aligned: DataFrame, water_limit: float = WATER_INDEX_LIMIT,
                   dice_smooth: float = 1e-6, iou_smooth: float = 1e-6) -> DataFrame:
    """Per area: the radar flood mask against open water on the flood-stage optical composite.

    Optical water is ``NDWI > water_limit``.  Dice ``(2 I + s) / (|mask| +
    |water| + s)``, IoU ``(I + s) / (U + s)`` and pixel accuracy are pooled
    over the area's pixels.
    """
    y = F.col("mask")
    p = (F.col("s2_flood_ndwi") > F.lit(water_limit)).cast("double")
    a = aligned.select(*AREA, y.alias("y"), p.alias("p"))
    s = a.groupBy(*AREA).agg(
        F.count(F.lit(1)).alias("pixels"), F.sum("y").alias("mask_pixels"), F.sum("p").alias("water_pixels"),
        F.sum(F.col("y") * F.col("p")).alias("both"),
        F.count_if((F.col("y") > 0) | (F.col("p") > 0)).alias("either"),
        F.count_if(F.col("y") == F.col("p")).alias("agree"))
    return s.select(
        *AREA, "pixels", F.col("mask_pixels").cast("long").alias("mask_pixels"),
        F.col("water_pixels").cast("long").alias("water_pixels"),
        ((F.lit(2.0) * F.col("both") + dice_smooth) / (F.col("mask_pixels") + F.col("water_pixels") + dice_smooth))
        .alias("dice"),
        ((F.col("both") + iou_smooth) / (F.col("either") + iou_smooth)).alias("iou"),
        (F.col("agree") / F.col("pixels")).alias("pixel_accuracy"))


FLOOD_LABEL_FRACTION = 0.01


def threshold_label(fraction, threshold: float = FLOOD_LABEL_FRACTION):
    """1 when the flood fraction reaches ``threshold``, else 0."""
    return (fraction >= F.lit(threshold)).cast("int")


def sanitize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Missing, NaN and infinite values of ``cols`` become 0."""
    def clean(c):
        v = F.col(c)
        return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0)).otherwise(v).alias(c)
    return df.select(*[clean(c) if c in cols else F.col(c) for c in df.columns])


def hydro_attach(patches: DataFrame, rain_year: DataFrame, river_year: DataFrame,
                 keys: tuple[str, ...] = ("state", "year")) -> DataFrame:
    """Yearly rain and river figures (full outer join of the two) attached to each patch; gaps 0."""
    k = list(keys)
    hydro = rain_year.join(river_year, k, "full")
    cols = [c for c in hydro.columns if c not in k]
    out = attach(patches, hydro, k, "left")
    return sanitize(out, [c for c in cols if dict(out.dtypes)[c] in ("double", "float", "int", "bigint")])


def patch_features(aligned: DataFrame, kept: DataFrame, size: int = 128,
                   threshold: float = FLOOD_LABEL_FRACTION) -> DataFrame:
    """Per kept patch: mean, population std, min and max of every aligned layer but the mask, and the flood label.

    ``kept`` holds ``(state, year, area, row, col, flood_fraction)`` of the
    kept tiles; pixels meet it by a semi-join on their tile origin.
    """
    layers = [c for c in aligned.columns if c not in (*KEY, "mask")]
    t = aligned.withColumns({"row": (F.floor(F.col("y") / size) * size).cast("int"),
                             "col": (F.floor(F.col("x") / size) * size).cast("int")})
    t = attach(t, kept.select(*AREA, "row", "col"), AREA + ["row", "col"], "left_semi")
    aggs = []
    for c in layers:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std"),
                 F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    stats = t.groupBy(*AREA, "row", "col").agg(*aggs)
    base = kept.select(*AREA, "row", "col", "flood_fraction",
                       threshold_label(F.col("flood_fraction"), threshold).alias("is_flood"))
    return base.join(stats, AREA + ["row", "col"], "left")
