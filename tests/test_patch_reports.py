"""Patch reports on made-up patch tables, checked against NumPy."""

import numpy as np

from basinframe.operators import patch_reports as pr

KEPT = "state string, year int, area string, row int, col int, pixels int, flood_fraction double"


def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    rows, groups = [], {}
    for g, n in (("a", 1), ("b", 2), ("c", 9), ("d", 400)):
        vals = rng.integers(0, 40, n) / 16384.0
        groups[g] = vals
        rows += [(g, float(v)) for v in vals]
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q25, r.q50, r.q75) for r in pr.exact_quantiles(df, ["g"], "v").collect()}
    for g, vals in groups.items():
        assert np.allclose(got[g], np.quantile(vals, [0.25, 0.5, 0.75]), rtol=0, atol=1e-15), g


def test_describe_columns_and_sample_std(spark):
    rows = [("S", 2019, "A", 0, c * 128, 16384, f) for c, f in enumerate([0.0, 0.0, 0.25, 0.5])]
    got = pr.fraction_describe(spark.createDataFrame(rows, KEPT)).collect()[0]
    v = np.array([0.0, 0.0, 0.25, 0.5])
    assert (got["count"], got["min"], got["max"]) == (4, 0.0, 0.5)
    assert np.isclose(got["std"], v.std(ddof=1)) and np.isclose(got["mean"], v.mean())
    assert (got.q25, got.q50, got.q75) == tuple(np.quantile(v, [0.25, 0.5, 0.75]))


def test_sampled_positions_follow_linspace(spark):
    sizes = [1, 2, 49, 50, 51, 137, 1500]
    rows, want = [], []
    for chunk, n in enumerate(sizes):
        rows += [("S", 2019, "A", chunk, p, float(p % 7) / 7.0) for p in range(n)]
        idx = np.linspace(0, n - 1, min(n, 50)).astype(int)
        want += [float(p % 7) / 7.0 for p in idx]
    df = spark.createDataFrame(rows, "state string, year int, area string, chunk_id int, local_patch int, "
                                     "flood_fraction double")
    got = pr.sampled_positive_rate(df).collect()[0]
    assert got.sampled_patches == len(want)
    assert np.isclose(got.positive_rate, np.mean(want))


def test_most_flooded_breaks_ties_by_position(spark):
    rows = [("S", 2019, "B", 0, 0, 16384, 0.5), ("S", 2019, "A", 128, 0, 16384, 0.5),
            ("S", 2019, "A", 0, 128, 16384, 0.5), ("S", 2019, "A", 0, 0, 16384, 0.25)]
    got = [(r.area, r.row, r.col) for r in pr.most_flooded(spark.createDataFrame(rows, KEPT), 3).collect()]
    assert got == [("A", 0, 128), ("A", 128, 0), ("B", 0, 0)]
