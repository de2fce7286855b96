"""Stage composites against a brute-force NumPy restatement over the stored tables."""

import os

import numpy as np
import pandas as pd
import pytest

from basinframe.plans import patches as plans
from basinframe.plans import raster as raster_plans

KEYS = ["state", "year", "area", "stage"]


def _scale(v, lo, hi):
    v = np.where(np.isposinf(v), hi, np.where(np.isneginf(v), lo, v))
    return (np.clip(v, lo, hi) - lo) / (hi - lo)


def _listing_key(path):
    return (0 if path.endswith(".tif") else 1, path)


def _stages(spark, tables, sensor):
    stages = plans.scene_stages(spark, tables).toPandas()
    status = raster_plans.scene_validation(spark, tables).toPandas()[["scene_id", "status"]]
    scenes = pd.read_parquet(os.path.join(tables, "scenes.parquet"))[["scene_id", "height", "width"]]
    s = stages.merge(status, on="scene_id").merge(scenes, on="scene_id")
    return s[(s.sensor == sensor) & s.stage.isin(["pre", "flood", "post"])]


def _close(got, want, cols):
    m = got.merge(want, on=KEYS + ["y", "x"], how="outer", suffixes=("", "_want"), indicator=True)
    assert (m["_merge"] == "both").all()
    for c in cols:
        assert np.allclose(m[c], m[f"{c}_want"], atol=1e-6), c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sar_composite_matches_brute_force(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    staged = _stages(spark, tables, "S1")
    staged = staged[staged.status == "ok"]
    pixels = pd.read_parquet(os.path.join(tables, "scene_pixels.parquet"))
    pixels = pixels[pixels.scene_id.isin(staged.scene_id)]
    want = []
    for key, g in staged.groupby(KEYS):
        g = g.assign(order=g.path.map(_listing_key)).sort_values("order")
        h, w = int(g.iloc[0].height), int(g.iloc[0].width)
        total, count = np.zeros((4, h, w)), np.zeros((h, w))
        for sid in g[(g.height == h) & (g.width == w)].scene_id:
            p = pixels[pixels.scene_id == sid]
            b = np.stack(p.bands.to_numpy())
            db = np.where(np.isnan(b[:, :2].astype(float)), -30.0, b[:, :2].astype(float))
            vv, vh = _scale(db[:, 0], -30.0, 5.0), _scale(db[:, 1], -35.0, 0.0)
            ch = np.stack([vv, vh, vv - vh, vv + vh])
            ok = (np.isfinite(ch) & (np.abs(ch) > 1e-6)).any(axis=0)
            ys, xs = p.y.to_numpy()[ok], p.x.to_numpy()[ok]
            total[:, ys, xs] += ch[:, ok]
            count[ys, xs] += 1
        mean = np.divide(total, count, out=np.zeros_like(total), where=count > 0)
        yy, xx = np.meshgrid(np.arange(h), np.arange(w), indexing="ij")
        frame = pd.DataFrame({"y": yy.ravel(), "x": xx.ravel(), "scenes": count.ravel().astype(int)})
        for i, c in enumerate(["vv", "vh", "vv_minus_vh", "vv_plus_vh"]):
            frame[c] = mean[i].ravel()
        for k, v in zip(KEYS, key):
            frame[k] = v
        want.append(frame)
    want = pd.concat(want)
    got = plans.sar_composite(spark, tables).toPandas()
    _close(got, want, ["vv", "vh", "vv_minus_vh", "vv_plus_vh", "scenes"])


def test_optical_composite_matches_brute_force_over_regridded_scenes(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    staged = _stages(spark, tables, "S2")[["scene_id"] + KEYS]
    bands = ["blue", "green", "red", "nir", "swir1", "swir2"]
    reg = raster_plans.regrid_optical(spark, tables).toPandas().merge(staged, on="scene_id")
    for b in bands:
        filled = reg[b].replace([np.inf, -np.inf], [1.0, 0.0]).fillna(0.0)
        counts = reg.assign(f=filled).groupby("scene_id").f.transform("max") > 2.0
        v = np.clip(np.where(counts, filled / 10000.0, filled), 0.0, 1.0)
        reg[b] = np.where(reg[b].isna(), np.nan, v)
    for b in bands:
        ok = np.isfinite(reg[b]) & (reg[b].abs() > 1e-6)
        reg[f"{b}_sum"], reg[f"{b}_n"] = reg[b].where(ok, 0.0), ok.astype(int)
    sums = reg.groupby(KEYS + ["y", "x"], as_index=False)[[f"{b}_{p}" for b in bands for p in ("sum", "n")]].sum()
    want = sums[KEYS + ["y", "x"]].copy()
    for b in bands:
        want[b] = np.where(sums[f"{b}_n"] > 0, sums[f"{b}_sum"] / sums[f"{b}_n"].clip(lower=1), 0.0)
    for name, (a, b) in {"ndvi": ("nir", "red"), "ndwi": ("green", "nir"),
                         "mndwi": ("green", "swir1"), "ndbi": ("swir1", "nir")}.items():
        want[name] = (want[a] - want[b]) / (want[a] + want[b] + 1e-6)
    got = plans.optical_composite(spark, tables).toPandas()
    _close(got, want, bands + ["ndvi", "ndwi", "mndwi", "ndbi"])
