"""Scene names, the flood-mask rule, patch selection and the patch graph on hand-worked inputs."""

import datetime as dt

from pyspark.sql import functions as F

from basinframe.functions import raster as rx
from basinframe.operators import patches


def test_sar_scaling_of_nodata(spark):
    df = spark.createDataFrame([([float("nan"), float("nan")],)], "bands array<float>")
    vv, vh = rx.sar_scaled(rx.band(0), rx.band(1))
    r = df.select(vv.alias("vv"), vh.alias("vh")).collect()[0]
    assert (r.vv, abs(r.vh - 1 / 7) < 1e-12, abs((r.vv - r.vh) + 1 / 7) < 1e-12) == (0.0, True, True)


def test_change_mask_thresholds(spark):
    df = spark.createDataFrame([(0.5, 0.60, 0.5, 0.50), (0.5, 0.70, 0.5, 0.60), (0.5, 0.50, 0.5, 0.48)],
                               "pv double, ph double, fv double, fh double")
    got = [r[0] for r in df.select(patches.turned_to_water(F.col("pv"), F.col("ph"), F.col("fv"), F.col("fh")).cast("int")).collect()]
    assert got == [1, 0, 0]


def _tiles(spark, fractions):
    rows = [("Kerala", 2019, "A", 0, i * 128, float(f)) for i, f in enumerate(fractions)]
    return spark.createDataFrame(rows, "state string, year int, area string, row int, col int, flood_fraction double")


def test_both_selection_rules(spark):
    fr = [0, 0, .5, 0, .005, 0, 0, .2, .3, .4, 0, 0]
    kept = sorted(r.col // 128 for r in patches.select_patches(_tiles(spark, fr)).collect())
    legacy = sorted(r.col // 128 for r in patches.select_patches_legacy(_tiles(spark, fr)).collect())
    assert kept == [2, 6, 7, 8, 9]
    assert legacy == [0, 2, 7, 8, 9, 10]


def test_chunks_follow_row_major_order(spark):
    kept = _tiles(spark, [0.5] * 7)
    got = {r.col // 128: (r.chunk_id, r.local_patch) for r in patches.assign_chunks(kept, 3).collect()}
    assert got == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (1, 0), 4: (1, 1), 5: (1, 2), 6: (2, 0)}


def test_full_grid_edges_and_degrees(spark):
    rows = [("S", 2019, "A", r * 128, c * 128, 0.5) for r in range(3) for c in range(3)]
    kept = spark.createDataFrame(rows, "state string, year int, area string, row int, col int, flood_fraction double")
    nodes = patches.patch_nodes(kept)
    edges = patches.grid_edges(nodes)
    assert edges.count() == 40
    deg = sorted(r["count"] for r in edges.groupBy("src").count().collect())
    assert deg == [3, 3, 3, 3, 5, 5, 5, 5, 8]
    assert edges.filter("src = dst").count() == 0
    pairs = {(r.src, r.dst) for r in edges.collect()}
    assert all((b, a) in pairs for a, b in pairs)


def test_two_linked_nodes_have_half_weights(spark):
    kept = spark.createDataFrame([("S", 2019, "A", 0, 0, 0.5), ("S", 2019, "A", 0, 128, 0.5),
                                  ("S", 2019, "B", 0, 0, 0.5)],
                                 "state string, year int, area string, row int, col int, flood_fraction double")
    nodes = patches.patch_nodes(kept)
    assert sorted(r.node_id for r in nodes.collect()) == [0, 1, 2]
    adj = patches.normalized_adjacency(patches.grid_edges(nodes), nodes)
    w = sorted(r.weight for r in adj.collect())
    assert w == [0.5, 0.5, 0.5, 0.5, 1.0]


def test_neighbor_mean_isolated_gets_zero(spark):
    edges = spark.createDataFrame([(0, 1), (2, 1)], "src long, dst long")
    values = spark.createDataFrame([(0, 1.0), (1, 5.0), (2, 3.0), (3, 7.0)], "node_id long, v double")
    got = {r.node_id: r.v_neighbor_mean for r in patches.neighbor_mean(edges, values, ["v"]).collect()}
    assert got == {0: 0.0, 1: 2.0, 2: 0.0, 3: 0.0}
