"""Per-pixel expressions for radar, optical and elevation bands.

Pixels arrive as ``bands array<float>``; everything is computed in double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Radar scaling bounds in dB and the value nodata takes before scaling.
VV_RANGE = (-30.0, 5.0)
VH_RANGE = (-35.0, 0.0)
SAR_NODATA_DB = -30.0

# Optical band order, the scene maximum above which counts are divided by
# 10,000, and the denominator guard of the normalised-difference indices.
OPTICAL_BANDS = ("blue", "green", "red", "nir", "swir1", "swir2")
REFLECTANCE_COUNT_LIMIT = 2.0
REFLECTANCE_DIVISOR = 10000.0
INDEX_EPSILON = 1e-6
SPECTRAL_INDICES = {
    "ndvi": ("nir", "red"),
    "ndwi": ("green", "nir"),
    "mndwi": ("green", "swir1"),
    "ndbi": ("swir1", "nir"),
}

# Elevation is clipped to this range in metres and scaled to [0, 1].
DEM_MAX_M = 2700.0

# Bands that decide validity and coverage, per sensor.
SENSOR_BANDS = {"S1": 2, "S2": 4, "DEM": 1}
COVERAGE_EPSILON = 1e-6


def band(i: int, bands: str = "bands") -> Column:
    """Band ``i`` (0-based) as double; null when the pixel has fewer bands."""
    return F.get(F.col(bands), i).cast("double")


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def has_data(c: Column) -> Column:
    """Not nodata: neither NaN nor null (infinities count as data)."""
    return c.isNotNull() & ~F.isnan(c)


def normalize_band(c: Column, lo: float, hi: float) -> Column:
    """NaN and -inf to ``lo``, +inf to ``hi``, clip, then scale to [0, 1]."""
    v = (F.when(c.isNull() | F.isnan(c), F.lit(lo))
          .when(c == F.lit(INF), F.lit(hi))
          .when(c == F.lit(-INF), F.lit(lo))
          .otherwise(c))
    clipped = F.least(F.greatest(v, F.lit(lo)), F.lit(hi))
    return (clipped - F.lit(lo)) / F.lit(max(hi - lo, 1e-6))


def sar_scaled(vv_db: Column, vh_db: Column) -> tuple[Column, Column]:
    """Scaled VV and VH: nodata first becomes -30 dB, then each band is normalised."""
    vv = F.when(has_data(vv_db), vv_db).otherwise(F.lit(SAR_NODATA_DB))
    vh = F.when(has_data(vh_db), vh_db).otherwise(F.lit(SAR_NODATA_DB))
    return normalize_band(vv, *VV_RANGE), normalize_band(vh, *VH_RANGE)


def reflectance_filled(c: Column) -> Column:
    """Optical value with NaN, null and -inf as 0 and +inf as 1."""
    return (F.when(c.isNull() | F.isnan(c), F.lit(0.0))
             .when(c == F.lit(INF), F.lit(1.0))
             .when(c == F.lit(-INF), F.lit(0.0))
             .otherwise(c))


def reflectance(c: Column, counts: Column) -> Column:
    """Reflectance in [0, 1]; ``counts`` is true when the scene band is in counts."""
    v = reflectance_filled(c)
    v = F.when(counts, v / F.lit(REFLECTANCE_DIVISOR)).otherwise(v)
    return F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0))


def normalized_difference(a: Column, b: Column) -> Column:
    return (a - b) / (a + b + F.lit(INDEX_EPSILON))


# Pixels with at most this many bands are tested by unrolled element access,
# which stays inside generated code; wider pixels fall back to ``exists``.
UNROLLED_BANDS = 8


def any_band(bands: str, k: int | None, pred) -> Column:
    """True when ``pred`` holds for any of the first ``k`` bands (all bands if ``k`` is None)."""
    b = F.col(bands)
    n = UNROLLED_BANDS if k is None else min(k, UNROLLED_BANDS)
    unrolled = F.lit(False)
    for i in range(n):
        e = F.get(b, i).cast("double")
        unrolled = unrolled | F.coalesce(pred(e), F.lit(False))
    if k is not None and k <= UNROLLED_BANDS:
        return unrolled
    rest = F.slice(b, 1, k) if k is not None else b
    wide = F.exists(rest, lambda e: F.coalesce(pred(e.cast("double")), F.lit(False)))
    return F.when(F.size(b) <= UNROLLED_BANDS, unrolled).otherwise(wide)


def is_valid_value(e: Column) -> Column:
    return is_finite(e) & (F.abs(e) > F.lit(COVERAGE_EPSILON))
