"""Packed patches against the row-wise raster operators, and an archive that is completed."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basinframe.functions import raster as rx
from basinframe.operators import raster
from basinframe.operators.packed_patches import CELLS, CHANNELS, PatchArchive, layer_scenes
from basinframe.sources.folders import stored
from basinframe.sources.tables import read_events, read_table


@pytest.fixture(scope="module")
def inputs(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    return read_table(spark, tables, "wide_scenes"), read_table(spark, tables, "wide_pixels"), read_events(spark, tables)


@pytest.fixture(scope="module")
def archive(spark, inputs, tmp_path_factory):
    made = PatchArchive(spark, str(tmp_path_factory.mktemp("packed")))
    made.complete(*inputs)
    return made


def test_unpacking_gives_back_every_pixel(inputs, archive):
    scenes, pixels, events = inputs
    checks = raster.SceneChecks(scenes, pixels)
    scene = {r.layer: r.scene_id for r in layer_scenes(checks, events).collect()}
    patches = archive.patches().orderBy(F.desc("row_px"), "col_px").limit(3).collect()
    assert len(patches) == 3 and set(scene) == {"s1_pre", "s1_event", "s2_event", "dem"}

    def plane(rows, patch, layer, columns):
        inside = rows.where((F.col("scene_id") == scene[layer]) & F.col("y").between(patch.row_px, patch.row_px + 127) & F.col("x").between(patch.col_px, patch.col_px + 127))
        return inside.toPandas().sort_values(["y", "x"])[columns].to_numpy().T.ravel()

    radar, dem, optical = raster.sar_features(checks), raster.dem_normalize(checks), raster.regrid_optical(checks).cache()
    most = optical.agg(*[F.max(rx.reflectance_filled(F.col(c))).alias(c) for c in rx.OPTICAL_BANDS]).first()
    scaled = optical.select("scene_id", "y", "x", *[rx.reflectance(F.col(c), F.lit(most[c] > 2)).alias(c) for c in rx.OPTICAL_BANDS])
    scaled = scaled.withColumns({name: rx.normalized_difference(F.col(a), F.col(b)) for name, (a, b) in rx.SPECTRAL_INDICES.items()})
    for patch in patches:
        for layer, rows in (("s1_pre", radar), ("s1_event", radar), ("dem", dem), ("s2_event", scaled)):
            columns = [c for c in rows.columns if c not in ("scene_id", "y", "x")]
            np.testing.assert_allclose(patch[layer], plane(rows, patch, layer, columns), atol=1e-6)
        assert {layer: len(patch[layer]) for layer in CHANNELS} == {layer: n * CELLS for layer, n in CHANNELS.items()}
        assert not any(patch.s1_post) and not any(patch.s2_pre)
        assert np.mean(patch.mask) == pytest.approx(patch.label_fraction)


def test_few_patches_are_unpacked_at_once(spark, tmp_path):
    rows = spark.range(0, 100, 1, 1).select("id", F.array_repeat(F.lit(0.0), 50).alias("layer"))
    assert stored(rows, f"{tmp_path}/wide", wide=True).count() == 100
    groups = [pq.ParquetFile(f).metadata for f in (tmp_path / "wide").glob("*.parquet")]
    assert max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) <= 16


def test_only_damaged_forced_and_missing_areas_are_packed_again(spark, inputs, archive):
    scenes, pixels, events = inputs
    before = set(archive.patches().inputFiles())
    archive.complete(scenes, pixels, events)
    assert set(archive.patches().inputFiles()) == before
    count = archive.patches().count()

    damaged = next(f for f in before if "/patches/" in f).removeprefix("file://")
    with open(damaged, "r+b") as file:
        file.truncate(100)
    no_dem = scenes.where("sensor <> 'DEM'").withColumns({"area": F.lit("no elevation"), "scene_id": F.col("scene_id") + 10**6})
    more = pixels.union(pixels.withColumn("scene_id", F.col("scene_id") + 10**6))
    archive.complete(scenes.union(no_dem.select(*scenes.columns)), more, events)
    assert archive.patches().count() == count and not before & {f for f in archive.patches().inputFiles() if "/patches/" in f}
    assert [(r.area, r.lacking) for r in archive.left_out().collect()] == [("no elevation", ["dem"])]
