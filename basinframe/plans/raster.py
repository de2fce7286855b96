"""Raster jobs: scene checks, band profiles, coverage, radar and optical
scaling, and regridding onto each area's reference radar grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinframe.operators import raster
from basinframe.sources.tables import read_table


def _scene_checks(spark: SparkSession, tables: str) -> raster.SceneChecks:
    return raster.SceneChecks(read_table(spark, tables, "scenes"),
                              read_table(spark, tables, "scene_pixels"))


def scene_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every catalogued scene with its band count, pixel count and status."""
    return _scene_checks(spark, tables).validation()


def band_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per scene and band: count, min, max and mean of finite values."""
    return raster.band_profile(read_table(spark, tables, "scene_pixels"))


def valid_windows(spark: SparkSession, tables: str) -> DataFrame:
    """The 512-pixel windows of each scene that hold any finite value."""
    return raster.valid_windows(read_table(spark, tables, "scene_pixels"))


def valid_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Exact valid-data share of every ok scene."""
    return raster.valid_coverage(_scene_checks(spark, tables))


def valid_coverage_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Valid-data share of every ok scene estimated on a preview grid."""
    return raster.valid_coverage_preview(_scene_checks(spark, tables))


def sar_features(spark: SparkSession, tables: str) -> DataFrame:
    """Scaled VV, VH, their difference and sum for every pixel of ok radar scenes."""
    return raster.sar_features(_scene_checks(spark, tables))


def optical_reflectance(spark: SparkSession, tables: str) -> DataFrame:
    """Optical reflectance and NDVI, NDWI, MNDWI, NDBI for every pixel of ok optical scenes."""
    return raster.optical_reflectance(_scene_checks(spark, tables))


def regrid_optical(spark: SparkSession, tables: str) -> DataFrame:
    """Optical scenes resampled bilinearly onto their area's reference radar grid."""
    return raster.regrid_optical(_scene_checks(spark, tables))


def dem_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Elevation on the reference radar grid, clipped and scaled to [0, 1]."""
    return raster.dem_normalize(_scene_checks(spark, tables))


# DuckDB restatements.  Lists are 1-based in DuckDB.

_DATA = "len(list_filter(bands[1:{k}], lambda e: e IS NOT NULL AND NOT isnan(e))) > 0"
_VALID = ("len(list_filter(bands[1:{k}], lambda e: e IS NOT NULL AND isfinite(e) "
          "AND abs(CAST(e AS DOUBLE)) > 0.000001)) > 0")

SCENE_CHECKS_CTE = f"""
px AS (
  SELECT scene_id, count(*) AS pixels, max(len(bands)) AS band_count,
         bool_or({_DATA.format(k=1)}) AS data_1, bool_or({_DATA.format(k=2)}) AS data_2,
         bool_or({_DATA.format(k=4)}) AS data_4,
         count(*) FILTER (WHERE {_VALID.format(k=1)}) AS valid_1,
         count(*) FILTER (WHERE {_VALID.format(k=2)}) AS valid_2,
         count(*) FILTER (WHERE {_VALID.format(k=4)}) AS valid_4
  FROM scene_pixels GROUP BY scene_id
),
checked AS (
  SELECT s.*, px.* EXCLUDE (scene_id), CAST(coalesce(band_count, 0) AS INTEGER) AS bands_n,
    CASE WHEN pixels IS NULL THEN 'unreadable'
         WHEN coalesce(band_count, 0) < CASE sensor WHEN 'S1' THEN 2 WHEN 'S2' THEN 4 ELSE 1 END
           THEN 'too_few_bands'
         WHEN NOT (CASE sensor WHEN 'S1' THEN data_2 WHEN 'S2' THEN data_4 ELSE data_1 END)
           THEN 'all_nodata'
         ELSE 'ok' END AS status
  FROM scenes s LEFT JOIN px USING (scene_id)
),
ok AS (SELECT * FROM checked WHERE status = 'ok')
"""

SCENE_VALIDATION_SQL = f"""
WITH {SCENE_CHECKS_CTE}
SELECT scene_id, sensor, bands_n AS band_count, CAST(coalesce(pixels, 0) AS BIGINT) AS pixels, status
FROM checked
"""

BAND_PROFILE_SQL = """
SELECT scene_id, CAST(b - 1 AS INTEGER) AS band, count(v) AS valid_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (
  SELECT scene_id, b, CASE WHEN raw IS NOT NULL AND isfinite(raw) THEN CAST(raw AS DOUBLE) END AS v
  FROM (SELECT scene_id, unnest(bands) AS raw, generate_subscripts(bands, 1) AS b FROM scene_pixels)
)
GROUP BY scene_id, b
"""

VALID_WINDOWS_SQL = """
SELECT scene_id, CAST((y // 512) * 512 AS INTEGER) AS row, CAST((x // 512) * 512 AS INTEGER) AS col,
       count(*) AS valid_pixels
FROM scene_pixels
WHERE len(list_filter(bands, lambda e: e IS NOT NULL AND isfinite(e))) > 0
GROUP BY 1, 2, 3
"""

VALID_COVERAGE_SQL = f"""
WITH {SCENE_CHECKS_CTE}
SELECT scene_id,
       (CASE sensor WHEN 'S1' THEN valid_2 WHEN 'S2' THEN valid_4 ELSE valid_1 END)
         / (height * width) AS coverage
FROM ok
"""


def _norm_sql(v: str, lo: float, hi: float) -> str:
    clean = (f"CASE WHEN isinf({v}) AND {v} > 0 THEN {hi} WHEN isinf({v}) THEN {lo} ELSE {v} END")
    return f"((least(greatest({clean}, {lo}), {hi}) - ({lo})) / ({hi} - ({lo})))"


_VV = "CASE WHEN bands[1] IS NULL OR isnan(bands[1]) THEN -30.0 ELSE CAST(bands[1] AS DOUBLE) END"
_VH = "CASE WHEN bands[2] IS NULL OR isnan(bands[2]) THEN -30.0 ELSE CAST(bands[2] AS DOUBLE) END"

SAR_FEATURES_SQL = f"""
WITH {SCENE_CHECKS_CTE},
scaled AS (
  SELECT p.scene_id, p.y, p.x, {_norm_sql('vv_db', -30.0, 5.0)} AS vv, {_norm_sql('vh_db', -35.0, 0.0)} AS vh
  FROM (SELECT *, {_VV} AS vv_db, {_VH} AS vh_db FROM scene_pixels) p
  WHERE p.scene_id IN (SELECT scene_id FROM ok WHERE sensor = 'S1')
)
SELECT scene_id, y, x, vv, vh, vv - vh AS vv_minus_vh, vv + vh AS vv_plus_vh FROM scaled
"""


def _fill_sql(i: int) -> str:
    v = f"bands[{i}]"
    return (f"CASE WHEN {v} IS NULL OR isnan({v}) THEN 0.0 WHEN isinf({v}) AND {v} > 0 THEN 1.0 "
            f"WHEN isinf({v}) THEN 0.0 ELSE CAST({v} AS DOUBLE) END")


_OPTICAL = ["blue", "green", "red", "nir", "swir1", "swir2"]

OPTICAL_REFLECTANCE_SQL = f"""
WITH {SCENE_CHECKS_CTE},
filled AS (
  SELECT scene_id, y, x, {', '.join(f'{_fill_sql(i + 1)} AS f{i}' for i in range(6))}
  FROM scene_pixels WHERE scene_id IN (SELECT scene_id FROM ok WHERE sensor = 'S2')
),
maxima AS (SELECT scene_id, {', '.join(f'max(f{i}) AS m{i}' for i in range(6))} FROM filled GROUP BY scene_id),
refl AS (
  SELECT f.scene_id, y, x,
    {', '.join(f'least(greatest(CASE WHEN m{i} > 2 THEN f{i} / 10000.0 ELSE f{i} END, 0.0), 1.0) AS {b}'
               for i, b in enumerate(_OPTICAL))}
  FROM filled f JOIN maxima USING (scene_id)
)
SELECT *, (nir - red) / (nir + red + 0.000001) AS ndvi, (green - nir) / (green + nir + 0.000001) AS ndwi,
       (green - swir1) / (green + swir1 + 0.000001) AS mndwi, (swir1 - nir) / (swir1 + nir + 0.000001) AS ndbi
FROM refl
"""


def _regrid_sql(sensor: str, bands: list[str]) -> str:
    """Gather form of bilinear regridding: four neighbours per target cell."""
    per_band = []
    for i, b in enumerate(bands):
        v = f"p.bands[{i + 1}]"
        ok = f"{v} IS NOT NULL AND NOT isnan({v})"
        w = f"sum(CASE WHEN {ok} THEN w END)"
        wv = f"sum(CASE WHEN {ok} THEN w * CAST({v} AS DOUBLE) END)"
        per_band.append(f"CASE WHEN max(nbands) > {i} THEN CASE WHEN coalesce({w}, 0) > 0 "
                        f"THEN {wv} / {w} ELSE 0.0 END END AS {b}")
    return f"""
WITH {SCENE_CHECKS_CTE},
tgt AS (
  SELECT state, year, area,
         arg_min(scene_id, (CASE WHEN suffix(path, '.tif') THEN 0 WHEN suffix(path, '.tiff') THEN 1 ELSE 2 END,
                            path)) AS t_id
  FROM ok WHERE sensor = 'S1' GROUP BY state, year, area
),
pairs AS (
  SELECT src.scene_id, src.bands_n AS nbands, src.height AS sh, src.width AS sw, src.x0 AS sx0,
         src.y0 AS sy0, src.dx AS sdx, src.dy AS sdy,
         t.height AS th, t.width AS tw, t.x0 AS tx0, t.y0 AS ty0, t.dx AS tdx, t.dy AS tdy
  FROM ok src JOIN tgt USING (state, year, area) JOIN ok t ON t.scene_id = tgt.t_id
  WHERE src.sensor = '{sensor}' AND src.crs = t.crs AND t.height IS NOT NULL AND t.width IS NOT NULL
    AND src.height IS NOT NULL AND src.width IS NOT NULL
),
cells AS (
  SELECT pairs.*, ty, tx FROM pairs, LATERAL range(th) r(ty), LATERAL range(tw) c(tx)
),
pos AS (
  SELECT scene_id, nbands, ty, tx,
         (tx0 + (tx + 0.5) * tdx - sx0) / sdx - 0.5 AS u,
         (ty0 + (ty + 0.5) * tdy - sy0) / sdy - 0.5 AS v
  FROM cells
),
nb AS (
  SELECT scene_id, nbands, ty, tx,
         CAST(floor(v) AS BIGINT) + oy AS sy, CAST(floor(u) AS BIGINT) + ox AS sx,
         (CASE WHEN ox = 0 THEN 1.0 - (u - floor(u)) ELSE u - floor(u) END)
           * (CASE WHEN oy = 0 THEN 1.0 - (v - floor(v)) ELSE v - floor(v) END) AS w
  FROM pos, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) d(oy, ox)
)
SELECT nb.scene_id, CAST(ty AS INTEGER) AS y, CAST(tx AS INTEGER) AS x, {', '.join(per_band)}
FROM nb LEFT JOIN scene_pixels p ON p.scene_id = nb.scene_id AND p.y = nb.sy AND p.x = nb.sx
GROUP BY nb.scene_id, ty, tx
"""


REGRID_OPTICAL_SQL = _regrid_sql("S2", _OPTICAL)

DEM_NORMALIZE_SQL = f"""
SELECT scene_id, y, x, least(greatest(coalesce(elevation, 0.0), 0.0), 2700.0) / 2700.0 AS elevation
FROM ({_regrid_sql('DEM', ['elevation'])})
"""
