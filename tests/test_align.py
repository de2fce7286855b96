"""Layer alignment and mask agreement on made-up pixel tables."""

import numpy as np

from basinframe.operators import align

SAR = "state string, year int, area string, y int, x int, stage string, vv double, vh double"
OPT = "state string, year int, area string, y int, x int, stage string, ndvi double, ndwi double, mndwi double"
ONE = "state string, year int, area string, y int, x int, {} double"


def _tables(spark):
    # Area A has every required layer; area B lacks elevation and must be dropped.
    sar = [("S", 2019, a, y, x, st, 0.5, 0.4) for a in "AB" for y in range(2) for x in range(2)
           for st in ("pre", "flood")]
    opt = [("S", 2019, "A", 0, 0, "flood", 0.1, 0.3, 0.2), ("S", 2019, "A", 1, 1, "flood", 0.1, -0.2, 0.2)]
    dem = [("S", 2019, "A", y, x, 0.25) for y in range(2) for x in range(2)]
    mask = [("S", 2019, a, y, x, float(y == x)) for a in "AB" for y in range(2) for x in range(2)]
    return (spark.createDataFrame(sar, SAR), spark.createDataFrame(opt, OPT),
            spark.createDataFrame(dem, ONE.format("elevation")), spark.createDataFrame(mask, ONE.format("mask")))


def test_incomplete_areas_are_dropped_and_gaps_read_zero(spark):
    out = align.align_layers(*_tables(spark)).toPandas()
    assert set(out.area) == {"A"} and len(out) == 4
    assert (out.s1_post_vv == 0.0).all() and (out.s2_pre_ndwi == 0.0).all()
    cell = out[(out.y == 0) & (out.x == 1)].iloc[0]
    assert (cell.s1_pre_vv, cell.s1_flood_vh, cell.s2_flood_ndwi, cell.elevation, cell["mask"]) == \
        (0.5, 0.4, 0.0, 0.25, 0.0)


def test_mask_agreement_formulas(spark):
    aligned = align.align_layers(*_tables(spark))
    r = align.mask_agreement(aligned).collect()[0]
    # Mask is the diagonal (0,0) and (1,1); water (NDWI > 0) is only (0,0).
    y = np.array([1, 0, 0, 1.0])
    p = np.array([1, 0, 0, 0.0])
    inter, union = (y * p).sum(), ((y + p) > 0).sum()
    assert np.isclose(r.dice, (2 * inter + 1e-6) / (y.sum() + p.sum() + 1e-6))
    assert np.isclose(r.iou, (inter + 1e-6) / (union + 1e-6))
    assert np.isclose(r.pixel_accuracy, (y == p).mean())
    assert (r.pixels, r.mask_pixels, r.water_pixels) == (4, 2, 1)


def test_overview_keeps_every_nth_cell(spark):
    aligned = align.align_layers(*_tables(spark))
    got = {(r.y, r.x) for r in align.raster_overview(aligned, stride=2).collect()}
    assert got == {(0, 0)}


def test_hydro_attach_full_then_left_with_zero_gaps(spark):
    kept = spark.createDataFrame([("S", 2019, 0.5), ("S", 2020, 0.005), ("T", 2019, 0.02)],
                                 "state string, year int, flood_fraction double")
    rain = spark.createDataFrame([("S", 2019, 10.0), ("T", 2019, float("nan"))], "state string, year int, rain double")
    river = spark.createDataFrame([("S", 2020, 2.0), ("U", 2019, 3.0)], "state string, year int, river double")
    out = align.hydro_attach(kept.withColumn("is_flood", align.threshold_label(kept.flood_fraction)), rain, river)
    got = {(r.state, r.year): (r.rain, r.river, r.is_flood) for r in out.collect()}
    assert got == {("S", 2019): (10.0, 0.0, 1), ("S", 2020): (0.0, 2.0, 0), ("T", 2019): (0.0, 0.0, 1)}
