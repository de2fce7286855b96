"""Raster jobs against their DuckDB restatements on stored scenes and pixels."""

import os

import pytest
from pyspark.sql import functions as F

from basinframe.operators.raster import SceneChecks, valid_coverage_preview
from basinframe.plans import raster as r
from tests.compare import assert_frames_match, duckdb_frame

CASES = [
    (r.scene_validation, r.SCENE_VALIDATION_SQL, ["scene_id"]),
    (r.band_profile, r.BAND_PROFILE_SQL, ["scene_id", "band"]),
    (r.valid_windows, r.VALID_WINDOWS_SQL, ["scene_id", "row", "col"]),
    (r.valid_coverage, r.VALID_COVERAGE_SQL, ["scene_id"]),
    (r.sar_features, r.SAR_FEATURES_SQL, ["scene_id", "y", "x"]),
    (r.optical_reflectance, r.OPTICAL_REFLECTANCE_SQL, ["scene_id", "y", "x"]),
    (r.regrid_optical, r.REGRID_OPTICAL_SQL, ["scene_id", "y", "x"]),
    (r.dem_normalize, r.DEM_NORMALIZE_SQL, ["scene_id", "y", "x"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables_root, scale, job, sql, key):
    tables = os.path.join(tables_root, scale)
    assert_frames_match(job(spark, tables), duckdb_frame(tables, sql), key, rel=1e-6, abs_tol=1e-7)


def test_preview_within_tolerance(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    exact = {r["scene_id"]: r["coverage"] for r in r_collect(r.valid_coverage(spark, tables))}
    est = {r["scene_id"]: r["coverage_estimate"] for r in r_collect(r.valid_coverage_preview(spark, tables))}
    assert set(exact) == set(est)
    for sid, cov in exact.items():
        assert 0.0 <= est[sid] <= 1.0
        assert abs(est[sid] - cov) <= 0.02


def test_preview_of_a_long_scene_with_an_empty_border(spark):
    scenes = spark.createDataFrame([(1, "S1", 5120, 10)], "scene_id long, sensor string, height int, width int")
    value = F.when(F.col("id") % 10 == 0, 0.0).otherwise(0.5)
    pixels = spark.range(51_200).select(F.lit(1).cast("long").alias("scene_id"), F.floor(F.col("id") / 10).cast("int").alias("y"),
                                        (F.col("id") % 10).cast("int").alias("x"), F.array(value, value).alias("bands"))
    row, = valid_coverage_preview(SceneChecks(scenes, pixels)).collect()
    assert row.coverage_estimate == pytest.approx(0.9, abs=0.02)


def r_collect(df):
    return df.collect()
